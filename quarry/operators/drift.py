"""Exports that come without a schema: keep every row, and report what differs
from the declared columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.columns import qcol

#: What a column's values may read as, the narrowest first.
FOUND_TYPES = {"bigint": "bigint", "double": "double", "timestamp": "timestamp_ntz", "string": "string"}


def gather_exports(spark: SparkSession, exports: Mapping[object, str], key: str) -> tuple[DataFrame, dict[object, list[str]]]:
    """The rows of all exports in one table of texts, and the columns that each delivered.

    ``exports`` maps what an export is told apart by to its folder of CSV files
    with a header. Columns are matched by name, whatever their order; one that
    an export lacks is null there. Nothing is typed, so no row is malformed.
    """
    rows, delivered = None, {}
    for name, path in exports.items():
        read = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
        delivered[name] = read.columns
        read = read.select(F.lit(name).alias(key), *[qcol(c) for c in read.columns])
        rows = read if rows is None else rows.unionByName(read, allowMissingColumns=True)
    return rows, delivered


def schema_drift(rows: DataFrame, delivered: Mapping[object, list[str]], declared: T.StructType, key: str) -> DataFrame:
    """One row for each export and column that differs from the declared schema.

    ``issue`` is ``missing`` (declared, not delivered), ``extra`` (delivered, not
    declared) or ``type`` (a value that doesn't read as declared). ``found_type``
    is the narrowest type that all values read as, null without values;
    ``bad_values`` counts those that don't read as declared. One pass finds the
    columns that differ, and a second one tries all types on those only; a row of
    counts for each export reaches the driver.
    """
    types = {f.name: f.dataType.simpleString() for f in declared}
    columns = [c for c in rows.columns if c != key]

    def count(kinds: Mapping[int, Mapping[str, str]]) -> dict[object, Row]:
        """How many values of each export read as the types named for a column."""
        counts = [F.count(qcol(columns[i]).try_cast(kind)).alias(f"{name}{i}") for i, wanted in kinds.items() for name, kind in wanted.items()]
        return {r[key]: r for r in rows.groupBy(qcol(key)).agg(*counts).collect()} if counts else {}

    # Every value reads as a string, so a declared string that all exports have can't differ.
    uneven = {c for names in delivered.values() for c in set(names) ^ set(types)}
    read = count({i: {"all": "string", "declared": types.get(c, "string")} for i, c in enumerate(columns) if c in uneven or types.get(c, "string") != "string"})
    issues = []
    for export, names in delivered.items():
        row = read.get(export)
        for c in dict.fromkeys([*types, *names]):
            i = columns.index(c) if c in columns else None
            n = row[f"all{i}"] if row and f"all{i}" in row else 0
            bad = n - row[f"declared{i}"] if n else 0
            issue = "missing" if c not in names else "extra" if c not in types else "type" if bad else None
            if issue:
                issues.append((export, c, issue, i, n, bad))
    found = count({i: FOUND_TYPES for _, _, _, i, n, _ in issues if n})
    out = []
    for export, c, issue, i, n, bad in issues:
        kind = next(name for name in FOUND_TYPES if found[export][f"{name}{i}"] == n) if n else None
        out.append((export, c, issue, kind, bad if issue == "type" else 0))
    texts = [T.StructField(c, T.StringType()) for c in ("column_name", "issue", "found_type")]
    schema = T.StructType([rows.schema[key], *texts, T.StructField("bad_values", T.LongType())])
    return rows.sparkSession.createDataFrame(out, schema)
