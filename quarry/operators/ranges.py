"""Order statistics of large columns.

Rows are cut into ranges of about equal size, whatever their values, so no task
has to order a whole column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.columns import qcol
from quarry.session import new_run_dir


def range_parts(df: DataFrame, keys: list[str], part: str = "part") -> DataFrame:
    """Write the rows cut into ranges of ``keys``; ``part`` numbers the ranges in the keys' order.

    Spark samples the keys to place the cuts, which may differ from one
    evaluation to the next; the written table keeps one choice of them.
    """
    cut = df.repartitionByRange(*[qcol(k) for k in keys]).withColumn(part, F.spark_partition_id())
    path = new_run_dir(df.sparkSession, "ranges")
    cut.write.parquet(path)
    return df.sparkSession.read.schema(cut.schema).parquet(path)


def exact_median(df: DataFrame, column: str) -> float | None:
    """The median of the non-null values, the mean of the middle two of an even number.

    Values are counted first. The driver gets one total for each range, and only
    the range that holds the middle is ordered.
    """
    counts = range_parts(df.filter(qcol(column).isNotNull()).groupBy(qcol(column).cast("double").alias("value"))
                         .agg(F.count(F.lit(1)).alias("n")), ["value"])
    totals = counts.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect()
    total = sum(r["n"] for r in totals)
    if not total:
        return None
    running = F.sum("n").over(Window.partitionBy("part").orderBy("value"))

    def value_at(place: int) -> float:
        for part, n in totals:
            if place < n:
                break
            place -= n
        here = counts.filter(F.col("part") == part).withColumn("upto", running)
        return here.filter(F.col("upto") > place).agg(F.min("value")).first()[0]

    low = value_at((total - 1) // 2)
    return low if total % 2 else (low + value_at(total // 2)) / 2


def is_continuous(df: DataFrame, column: str) -> bool:
    """Whether a column can hold about as many different numbers as rows."""
    return isinstance(df.select(qcol(column)).schema[0].dataType, T.FractionalType)


def exact_quantiles(values: DataFrame, keys: list[str], value: str, shares: Sequence[float]) -> DataFrame:
    """Exact quantiles of each group's non-null values: the keys and ``q``, a value for each share.

    A quantile lies at place ``share * (n - 1)`` of the ordered values, between
    two of them in proportion. Equal values are counted first and the counts cut
    into ranges over all groups at once. A range's total tells which places it
    holds, and only ranges with a wanted place are ordered, each by itself. So a
    single group of different values is spread over all tasks.
    """
    named = values.filter(qcol(value).isNotNull()).select(*[qcol(k).alias(f"k{i}") for i, k in enumerate(keys)], qcol(value).cast("double").alias("value"))
    groups = [f"k{i}" for i in range(len(keys))]
    # Keys may be null; as structs they are compared and joined like any other value.
    counted = named.groupBy(F.struct(F.lit(0).alias("_"), *groups).alias("group"), "value").agg(F.count(F.lit(1)).alias("n"))
    counts = range_parts(counted, ["group", "value"])
    totals = counts.groupBy("group", "part").agg(F.sum("n").alias("n"))
    so_far = Window.partitionBy("group").orderBy("part")
    totals = totals.withColumns({"end": F.sum("n").over(so_far), "size": F.sum("n").over(Window.partitionBy("group"))})
    wanted = F.array(*[F.lit(float(p)) for p in shares])
    places = F.array_distinct(F.flatten(F.transform(wanted, lambda p: F.array(F.floor(p * (F.col("size") - 1)), F.ceil(p * (F.col("size") - 1))))))
    totals = totals.withColumn("places", F.filter(places, lambda at: (at < F.col("end")) & (at >= F.col("end") - F.col("n"))))
    holding = totals.filter(F.size("places") > 0).select("group", "part", "places", "size", (F.col("end") - F.col("n")).alias("start"))
    ordered = counts.join(holding, ["group", "part"])
    upto = F.col("start") + F.sum("n").over(Window.partitionBy("group", "part").orderBy("value"))
    found = ordered.withColumn("upto", upto).withColumn("at", F.explode(F.filter("places", lambda at: (at < F.col("upto")) & (at >= F.col("upto") - F.col("n")))))
    by_place = found.groupBy("group", "size").agg(F.map_from_entries(F.collect_list(F.struct("at", "value"))).alias("values"))

    def between(p):
        place = p * (F.col("size") - 1)
        low, high = F.floor(place), F.ceil(place)
        first, second = F.element_at("values", low), F.element_at("values", high)
        return F.when(low == high, first).otherwise((high - place) * first + (place - low) * second)

    return by_place.select(*[F.col(f"group.k{i}").alias(k) for i, k in enumerate(keys)], F.transform(wanted, between).alias("q"))


def column_quantiles(df: DataFrame, columns: Sequence[str], shares: Sequence[float]) -> dict[str, list[float] | None]:
    """Exact quantiles of some columns, null for those without values; a few numbers for each column.

    Whole numbers repeat, so one pass that counts their values does for them.
    """
    continuous = [c for c in columns if is_continuous(df, c)]
    whole = [c for c in columns if c not in continuous]
    found: dict[str, list[float] | None] = dict.fromkeys(columns)
    if whole:
        row = df.agg(*[F.percentile(qcol(c), F.array(*[F.lit(p) for p in shares])).alias(f"q{i}") for i, c in enumerate(whole)]).first()
        found |= dict(zip(whole, row))
    if continuous:
        long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), qcol(c).cast("double").alias("value")) for c in continuous])))
        found |= {r["column"]: r["q"] for r in exact_quantiles(long, ["column"], "value", shares).collect()}
    return found
