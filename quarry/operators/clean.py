"""Projection, filtering and cleaning operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.columns import qcol
from quarry.operators.ranges import column_quantiles, is_continuous


_KINDS = {
    "string": (T.StringType,),
    "integer": (T.ByteType, T.ShortType, T.IntegerType, T.LongType),
    "float": (T.FloatType, T.DoubleType, T.DecimalType),
}


def columns_of_kind(df: DataFrame, kind: str) -> list[str]:
    """Names of the string, integer or float columns, in table order."""
    types = _KINDS[kind]
    return [f.name for f in df.schema.fields if isinstance(f.dataType, types)]


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Keep only the string, integer or float columns."""
    return df.select(*[qcol(c) for c in columns_of_kind(df, kind)])


def dedup_rows(df: DataFrame) -> DataFrame:
    """Drop rows equal on all columns (nulls compare equal)."""
    return df.dropDuplicates()


def any_null(cols: list[str]) -> Column:
    """True where any listed column is null (false for an empty list)."""
    if not cols:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [qcol(c).isNull() for c in cols])


def quarantine_null_keys(df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (kept, rejected) where rejected rows have a null key.

    With no keys nothing is rejected.
    """
    bad = any_null(keys)
    return df.filter(~bad), df.filter(bad)


def filter_slice(df: DataFrame, member_col: str, members: list, range_col: str,
                 lo, hi) -> DataFrame:
    """Rows whose ``member_col`` is in ``members`` and ``range_col`` lies in
    [lo, hi]. Null values are never selected; an empty set selects nothing."""
    if not members:
        return df.limit(0)
    return df.filter(qcol(member_col).isin(list(members)) & qcol(range_col).between(lo, hi))


def drop_sentinel_rows(df: DataFrame, cols: list[str], token: str = "?") -> DataFrame:
    """Drop rows where any listed column equals ``token``; nulls stay."""
    hit = reduce(lambda a, b: a | b, [qcol(c).eqNullSafe(F.lit(token)) for c in cols], F.lit(False))
    return df.filter(~hit)


def filter_regex(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Rows whose value contains a match of ``pattern``; null never matches.

    Python-style patterns where ``\\s`` covers Unicode spaces should be passed
    with the ``(?U)`` flag, which Java regexes need for the same meaning.
    """
    return df.filter(F.coalesce(qcol(col).rlike(pattern), F.lit(False)))


def filter_caps(df: DataFrame, caps: dict[str, float]) -> DataFrame:
    """Keep rows at or below each column's cap (a null value fails the test)."""
    cond = reduce(lambda a, b: a & b, [qcol(c) <= F.lit(v) for c, v in caps.items()], F.lit(True))
    return df.filter(cond)


def quartiles(df: DataFrame, col: str) -> tuple[float | None, float | None]:
    """Exact, linearly interpolated first and third quartiles of a column."""
    found = column_quantiles(df, [col], [0.25, 0.75])[col]
    return (found[0], found[1]) if found else (None, None)


def trim_outliers_iqr(df: DataFrame, cols: list[str], k: float = 1.5,
                      report: list | None = None) -> DataFrame:
    """Column by column, drop rows strictly above Q3 + k*IQR of the rows left.

    Each column's quartiles are recomputed on the survivors of the previous
    column, so the steps are sequential. The lower fence is not applied and a
    null value stays. When ``report`` is a list, one dict per step is appended
    (column, q1, q3, upper fence, removed, remaining).

    Each step is one aggregation over the current rows, or an ordering by ranges
    for continuous columns; the fence is then a literal in the filter, so no
    join is needed.
    """
    current = df
    steps = []
    for step, col in enumerate(cols, start=1):
        # One pass gives this column's quartiles and the row count left by
        # the previous step.
        continuous = is_continuous(current, col)
        quartiles_here = F.lit(None) if continuous else F.percentile(qcol(col), F.array(F.lit(0.25), F.lit(0.75)))
        stats = current.agg(quartiles_here.alias("q"), F.count(F.lit(1)).alias("n")).first()
        q = column_quantiles(current, [col], [0.25, 0.75])[col] if continuous else stats["q"]
        q1, q3 = (q[0], q[1]) if q is not None else (None, None)
        steps.append({"step": step, "column_name": col, "q1": q1, "q3": q3, "before": stats["n"]})
        if q1 is None:
            steps[-1]["upper_fence"] = None
            continue
        upper = q3 + k * (q3 - q1)
        steps[-1]["upper_fence"] = upper
        current = current.filter(qcol(col).isNull() | (qcol(col) <= F.lit(upper)))
    if report is not None and steps:
        final = current.count()
        for i, s in enumerate(steps):
            after = steps[i + 1]["before"] if i + 1 < len(steps) else final
            report.append({"step": s["step"], "column_name": s["column_name"], "q1": s["q1"],
                           "q3": s["q3"], "upper_fence": s["upper_fence"],
                           "removed": s["before"] - after, "remaining": after})
    return current


def rows_with_nulls(df: DataFrame) -> DataFrame:
    """Rows with a null in any column."""
    return df.filter(any_null(df.columns))


def null_column_names(df: DataFrame) -> Column:
    """Array of the names of a row's null columns, in table order."""
    return F.filter(
        F.array(*[F.when(qcol(c).isNull(), F.lit(c)) for c in df.columns]),
        lambda x: x.isNotNull(),
    )


def check_constraints(df: DataFrame, table_name: str, unique: list[str] | None = None,
                      not_null: list[str] | None = None) -> DataFrame:
    """Key and not-null violations, one row per (rule, offending key value).

    Returns ``table_name, rule, key_value, violations``: 'not_null' rows carry a
    null key value and the number of offending rows; 'unique' rows carry each
    key value held by more than one row and its row count. Aggregation is
    partial per partition before the shuffle, so a hot key costs one row.
    """
    parts = []
    for col in not_null or []:
        parts.append(df.filter(qcol(col).isNull()).agg(F.count(F.lit(1)).alias("violations"))
                     .filter("violations > 0")
                     .select(F.lit(table_name).alias("table_name"), F.lit("not_null").alias("rule"),
                             F.lit(None).cast("string").alias("key_value"), "violations"))
    if unique:
        key = (qcol(unique[0]).cast("string") if len(unique) == 1
               else F.concat_ws("|", *[qcol(c).cast("string") for c in unique]))
        parts.append(df.filter(~any_null(unique)).groupBy(key.alias("key_value"))
                     .agg(F.count(F.lit(1)).alias("violations")).filter("violations > 1")
                     .select(F.lit(table_name).alias("table_name"), F.lit("unique").alias("rule"),
                             "key_value", "violations"))
    if not parts:
        raise ValueError("no constraint given")
    return reduce(DataFrame.unionByName, parts)


def one_row_per_key(df: DataFrame, keys: list[str], prefer: list[str] | None = None) -> DataFrame:
    """One row per key. Copies of a row collapse; if a key ever carried
    different rows, the greatest by ``prefer`` columns, then the whole row,
    wins, so the choice is deterministic.

    Written as a max over a struct of the row, which combines map-side. It needs
    every column and sorts; where copies are identical, select what is needed
    and take ``distinct()`` instead.
    """
    prefer = prefer or []
    others = [c for c in df.columns if c not in keys and c not in prefer]
    best = F.max(F.struct(*[qcol(c) for c in prefer + others])).alias("__r")
    return df.groupBy(*[qcol(k) for k in keys]).agg(best).select(
        *[qcol(k) for k in keys], *[F.col("__r").getField(c).alias(c) for c in prefer + others]).select(
        *[qcol(c) for c in df.columns])
