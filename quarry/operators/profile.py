"""Profiling and descriptive statistics.

All per-column statistics are computed in one aggregation over the table
(columns side by side), or over a long (column, value) form that Spark
pre-aggregates map-side, so the number of passes does not grow with the
number of columns. Quartiles are exact and linearly interpolated; the
approximate variant is opt-in.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.clean import qcol
from quarry.operators.ranges import column_quantiles, exact_quantiles, is_continuous

QUARTILES = [0.25, 0.5, 0.75]


def long_values(df: DataFrame, cols: list[str], ids: list[str] | None = None,
                value_type: str = "string") -> DataFrame:
    """Melt ``cols`` into (ids..., column_name, value) with a common type."""
    ids = ids or []
    casted = df.select(*[qcol(c) for c in ids], *[qcol(c).cast(value_type).alias(c) for c in cols])
    return casted.unpivot(ids, cols, "column_name", "value")


def table_profile(df: DataFrame) -> DataFrame:
    """Row count and, per column, Spark type name, non-null and null counts."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(qcol(c)).alias(f"c{i}") for i, c in enumerate(cols)])
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                 F.col(f"c{i}").alias("non_null"), F.lit(i).alias("pos"))
        for i, c in enumerate(cols)]))
    return (counts.select(F.col("__rows").alias("total_rows"), stack.alias("s"))
            .select("s.column_name", "s.data_type", F.col("s.non_null").cast("bigint").alias("non_null"),
                    (F.col("total_rows") - F.col("s.non_null")).cast("bigint").alias("nulls"),
                    F.col("total_rows").cast("bigint").alias("total_rows")))


def distinct_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Exact distinct non-null values per column.

    The table is melted to (column, value) and deduplicated with a two-level
    aggregation: the first groups by (column, value) with map-side partial
    aggregation, the second counts per column. No single task sees one
    column's whole set of values.
    """
    cols = cols or df.columns
    melted = long_values(df, cols).filter(F.col("value").isNotNull())
    per_value = melted.groupBy("column_name", "value").agg(F.lit(1).alias("one"))
    counted = per_value.groupBy("column_name").agg(F.count(F.lit(1)).cast("bigint").alias("distinct_values"))
    # Columns with no non-null value still get a row.
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (names.join(counted, "column_name", "left")
            .select("column_name", F.coalesce("distinct_values", F.lit(0).cast("bigint")).alias("distinct_values")))


def duplicate_rows(df: DataFrame, chunk: int = 100_000) -> DataFrame:
    """Every extra copy of a fully repeated row (nulls compare equal).

    Rows are counted per distinct value with partial aggregation. A group of
    c copies emits c - 1 rows; the copies are first cut into chunks of at
    most ``chunk`` rows and the chunks are spread over tasks, so one hugely
    repeated row does not make a single task emit all of its copies.
    """
    cols = df.columns
    counted = df.groupBy(*[qcol(c) for c in cols]).agg(F.count(F.lit(1)).alias("__c"))
    extra = counted.filter(F.col("__c") > 1).withColumn("__extra", F.col("__c") - 1)
    chunks = extra.select(*[qcol(c) for c in cols], F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.floor((F.col("__extra") - 1) / F.lit(chunk)).cast("bigint"))).alias("__k"),
        "__extra")
    sized = chunks.withColumn("__n", F.least(F.lit(chunk).cast("bigint"),
                                             F.col("__extra") - F.col("__k") * F.lit(chunk)))
    spread = sized.repartition(qcol(cols[0]), F.col("__k"))
    return spread.select(*[qcol(c) for c in cols],
                         F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("__n"))).alias("__i")).drop("__i")


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per column."""
    continuous = column_quantiles(df, [c for c in cols if is_continuous(df, c)], QUARTILES)
    aggs = []
    for i, c in enumerate(cols):
        x = qcol(c).cast("double")
        quartiles = F.percentile(x, F.array(*[F.lit(q) for q in QUARTILES]))
        if c in continuous:
            quartiles = F.array(*[F.lit(q).cast("double") for q in continuous[c] or [None] * 3])
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"), quartiles.alias(f"q{i}")]
    wide = df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("count"),
                 F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("std"), F.col(f"lo{i}").alias("min"),
                 F.col(f"q{i}")[0].alias("q1"), F.col(f"q{i}")[1].alias("median"),
                 F.col(f"q{i}")[2].alias("q3"), F.col(f"hi{i}").alias("max"))
        for i, c in enumerate(cols)]))
    return wide.select(stack.alias("s")).select("s.*")


def approx_quartiles(df: DataFrame, cols: list[str], accuracy: int = 10_000) -> DataFrame:
    """One-pass approximate quartiles per column (Greenwald-Khanna sketches).

    With ``accuracy`` a, the rank error is at most n / a, and every returned
    value is a value of the column. ``n`` is exact.
    """
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count(qcol(c)).alias(f"n{i}"),
                 F.percentile_approx(qcol(c), [0.25, 0.5, 0.75], accuracy).alias(f"q{i}")]
    wide = df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("n"),
                 F.col(f"q{i}")[0].alias("q1"), F.col(f"q{i}")[1].alias("median"),
                 F.col(f"q{i}")[2].alias("q3"))
        for i, c in enumerate(cols)]))
    return wide.select(stack.alias("s")).select("s.*")


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count and share of each non-null value per column, most frequent first.

    Totals per column come from the per-value counts (a table with one row
    per distinct value), so the raw rows are read once.
    """
    counts = (long_values(df, cols).filter(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    totals = counts.groupBy("column_name").agg(F.sum("rows").alias("__total"))
    return (counts.join(totals, "column_name")
            .select("column_name", "value", F.col("rows").cast("bigint").alias("rows"),
                    (F.col("rows") / F.col("__total")).alias("share"))
            .orderBy("column_name", F.desc("rows"), "value"))


def crosstab_counts(df: DataFrame, cols: list[str], label: str) -> DataFrame:
    """Rows per (column, non-null value, label in {0, 1}); absent pairs give 0.

    Both label counts are taken in the same aggregation and then melted, so
    the zero cells need no join against a grid of all combinations.
    """
    melted = long_values(df, cols, ids=[label]).filter(F.col("value").isNotNull())
    wide = melted.groupBy("column_name", "value").agg(
        F.count_if(F.col(label) == 0).cast("bigint").alias("l0"),
        F.count_if(F.col(label) == 1).cast("bigint").alias("l1"))
    return wide.select("column_name", "value", F.explode(F.array(
        F.struct(F.lit(0).alias("label"), F.col("l0").alias("rows")),
        F.struct(F.lit(1).alias("label"), F.col("l1").alias("rows")))).alias("s")).select(
        "column_name", "value", "s.label", "s.rows")


def columns_matching(df: DataFrame, cols: list[str], pattern: str) -> DataFrame:
    """Columns holding values that contain a match: matching row count and
    the smallest matching value, for columns with at least one match."""
    aggs = []
    for i, c in enumerate(cols):
        hit = F.coalesce(qcol(c).rlike(pattern), F.lit(False))
        aggs += [F.count_if(hit).alias(f"n{i}"), F.min(F.when(hit, qcol(c))).alias(f"e{i}")]
    wide = df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("rows_matching"),
                 F.col(f"e{i}").alias("example")) for i, c in enumerate(cols)]))
    return wide.select(stack.alias("s")).select("s.*").filter("rows_matching > 0")


def iqr_report(df: DataFrame, cols: list[str], k: float = 1.5) -> DataFrame:
    """Quartiles, fences, and count/percentage of values above the upper fence.

    Pass 1 computes the quartiles (a handful of numbers per column, brought to
    the driver); pass 2 counts values above the fences, given as literals.
    """
    found = column_quantiles(df, cols, [0.25, 0.75])
    stats = []
    for c in cols:
        q = found[c]
        q1, q3 = (q[0], q[1]) if q is not None else (None, None)
        iqr = None if q1 is None else q3 - q1
        stats.append((c, q1, q3, iqr, None if q1 is None else q1 - k * iqr, None if q1 is None else q3 + k * iqr))
    aggs = []
    for i, (c, _, _, _, _, upper) in enumerate(stats):
        above = F.lit(False) if upper is None else qcol(c) > F.lit(upper)
        aggs += [F.count_if(above).alias(f"a{i}"), F.count(qcol(c)).alias(f"n{i}")]
    counts = df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(q1).cast("double").alias("q1"),
                 F.lit(q3).cast("double").alias("q3"), F.lit(iqr).cast("double").alias("iqr"),
                 F.lit(lo).cast("double").alias("lower_fence"), F.lit(hi).cast("double").alias("upper_fence"),
                 F.col(f"a{i}").cast("bigint").alias("above"),
                 F.try_divide(F.col(f"a{i}") * F.lit(100.0), F.col(f"n{i}")).alias("above_pct"))
        for i, (c, q1, q3, iqr, lo, hi) in enumerate(stats)]))
    return counts.select(stack.alias("s")).select("s.*")


def box_stats(df: DataFrame, cols: list[str], by: str, k: float = 1.5) -> DataFrame:
    """Per column and class: quartiles, whiskers (extreme values inside the
    inclusive fences) and the number of values outside them.

    The quartiles come from the long form, all columns and classes at once; the small
    (column, class) stats table is joined back on its key (AQE broadcasts it
    at runtime) for the whisker pass.
    """
    melted = long_values(df, cols, ids=[by], value_type="double").filter(F.col("value").isNotNull())
    if any(is_continuous(df, c) for c in cols):
        stats = exact_quantiles(melted, ["column_name", by], "value", QUARTILES)
    else:
        stats = melted.groupBy("column_name", by).agg(F.percentile("value", F.array(*[F.lit(q) for q in QUARTILES])).alias("q"))
    stats = stats.select("column_name", by, F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                         F.col("q")[2].alias("q3"))
    stats = stats.withColumns({"lo": F.col("q1") - k * (F.col("q3") - F.col("q1")),
                               "hi": F.col("q3") + k * (F.col("q3") - F.col("q1"))})
    inside = (F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi"))
    whiskers = melted.join(stats, ["column_name", by]).groupBy("column_name", by).agg(
        F.min(F.when(inside, F.col("value"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("value"))).alias("whisker_high"),
        F.count_if(~inside).cast("bigint").alias("outliers"))
    return stats.join(whiskers, ["column_name", by]).select(
        "column_name", F.col(by).alias("label"), "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def corr_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pairwise Pearson correlation in long form (every ordered pair).

    Each pair uses the rows where both values are present. A column constant
    over those rows gives null; the diagonal is 1 otherwise. One aggregation
    computes every pair's covariance and deviations.
    """
    aggs = []
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    for i, j in pairs:
        a, b = qcol(cols[i]).cast("double"), qcol(cols[j]).cast("double")
        both = a.isNotNull() & b.isNotNull()
        aggs += [F.covar_samp(F.when(both, a), F.when(both, b)).alias(f"cv_{i}_{j}"),
                 F.stddev_samp(F.when(both, a)).alias(f"sa_{i}_{j}"),
                 F.stddev_samp(F.when(both, b)).alias(f"sb_{i}_{j}")]
    wide = df.agg(*aggs)
    entries = []
    for i, j in pairs:
        sa, sb = F.col(f"sa_{i}_{j}"), F.col(f"sb_{i}_{j}")
        defined = (sa > 0) & (sb > 0)
        r = F.when(defined, F.lit(1.0) if i == j else
                   F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col(f"cv_{i}_{j}") / (sa * sb))))
        entries.append(F.struct(F.lit(cols[i]).alias("column_a"), F.lit(cols[j]).alias("column_b"), r.alias("r")))
        if i != j:
            entries.append(F.struct(F.lit(cols[j]).alias("column_a"), F.lit(cols[i]).alias("column_b"),
                                    r.alias("r")))
    return wide.select(F.explode(F.array(*entries)).alias("s")).select("s.*")


def density_by_group(df: DataFrame, cols: list[str], by: str, points: int = 101) -> DataFrame:
    """Gaussian kernel density per column and class on an even grid.

    Bandwidth h = s * n^(-1/5) (s the class's sample std); the grid spans the
    column's minimum to maximum over all rows. Values are first counted per
    (column, class, value), so the grid expansion is over distinct values,
    not rows; the per-group constants form a small table joined by key.
    """
    melted = long_values(df, cols, ids=[by], value_type="double").filter(F.col("value").isNotNull())
    per_value = melted.groupBy("column_name", by, "value").agg(F.count(F.lit(1)).alias("w"))
    group_stats = melted.groupBy("column_name", by).agg(F.count(F.lit(1)).alias("n"),
                                                       F.stddev_samp("value").alias("s"))
    ranges = melted.groupBy("column_name").agg(F.min("value").alias("gmin"), F.max("value").alias("gmax"))
    consts = group_stats.join(ranges, "column_name").withColumn(
        "h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    step = (F.col("gmax") - F.col("gmin")) / F.lit(points - 1)
    grid = consts.select("column_name", by, "n", "h", "gmin", step.alias("step"),
                         F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("grid_index"))
    grid = grid.withColumn("x", F.col("gmin") + F.col("grid_index") * F.col("step"))
    kernel = per_value.join(consts.select("column_name", by, "h", "gmin", "gmax"), ["column_name", by])
    kernel = kernel.select("column_name", by, "value", "w", "h", "gmin",
                           ((F.col("gmax") - F.col("gmin")) / F.lit(points - 1)).alias("step"),
                           F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("grid_index"))
    x = F.col("gmin") + F.col("grid_index") * F.col("step")
    sums = kernel.groupBy("column_name", by, "grid_index").agg(
        F.sum(F.when(F.col("h") > 0, F.col("w") * F.exp(-F.pow(x - F.col("value"), 2) / (2 * F.pow(F.col("h"), 2))))).alias("k"))
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    return (grid.join(sums, ["column_name", by, "grid_index"], "left")
            .select("column_name", F.col(by).alias("label"), "grid_index", "x",
                    F.when(F.col("h") > 0, F.col("k") / norm).alias("density")))


def rate_by_group(df: DataFrame, dims: list[str], target: str) -> DataFrame:
    """Target mean per value of each dimension with a 95% normal interval.

    se = sample std / sqrt(n) (null below two rows). Null group values and
    null targets are left out.
    """
    parts = []
    for d in dims:
        g = (df.filter(qcol(d).isNotNull() & qcol(target).isNotNull()).groupBy(qcol(d).alias("value"))
             .agg(F.count(F.lit(1)).alias("n"), F.avg(qcol(target)).alias("rate"),
                  F.stddev_samp(qcol(target)).alias("sd")))
        parts.append(g.select(F.lit(d).alias("dimension"), "value", F.col("n").cast("bigint"), "rate",
                              F.when(F.col("n") >= 2, F.col("sd") / F.sqrt("n")).alias("se")))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("dimension", "value", "n", "rate", "se",
                      (F.col("rate") - 1.96 * F.col("se")).alias("lo"),
                      (F.col("rate") + 1.96 * F.col("se")).alias("hi"))
