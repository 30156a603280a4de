"""Warehouse load operators: batch checks, change detection, SCD type 1 and 2.

History tables carry ``effective_from`` / ``effective_to`` (read as the
half-open interval [from, to)); the open version of a key ends at the high
date 9999-12-31 00:00:00.

The merges are pure DataFrame functions. Publishing is done by
:class:`SnapshotTable`: every run writes one complete new snapshot folder and
then appends a commit record, so a half-written run is never visible and a
restart resumes from the first run without a commit record.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.keys import dashed_md5
from quarry.operators.clean import any_null, qcol

HIGH_DATE = dt.datetime(9999, 12, 31)
HIGH_DATE_TEXT = "9999-12-31 00:00:00"


def high_date() -> Column:
    return F.lit(HIGH_DATE_TEXT).cast("timestamp_ntz")


def ts_literal(value: dt.datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def run_instant() -> dt.datetime:
    """The current instant (UTC, no zone, whole seconds): one value per run."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def null_safe_equal(cols: list[str], left: str, right: str) -> Column:
    """True where every column is equal between two aliases, nulls equal."""
    return reduce(lambda a, b: a & b,
                  [F.col(f"{left}.`{c}`").eqNullSafe(F.col(f"{right}.`{c}`")) for c in cols],
                  F.lit(True))


# ---------------------------------------------------------------------------
# Batch checks for keyed loads


def conflicting_keys(rows: DataFrame, batch_cols: list[str], key: str) -> DataFrame:
    """Non-null keys that hold two or more different rows of one batch, marked ``_conflict``.

    Rows are told apart by two 64-bit checksums, together as long as a
    surrogate key, so the shuffle moves keys and checksums, never whole rows.
    """
    # A null leaves a checksum as it is, so each column also says whether it is null.
    columns = [part for c in rows.columns for part in (qcol(c), qcol(c).isNull())]
    marks = [F.xxhash64(F.lit(seed), *columns) for seed in (1, 2)]
    return (rows.filter(qcol(key).isNotNull())
            .groupBy(*[qcol(c) for c in batch_cols], qcol(key))
            .agg(*[(F.min(m) != F.max(m)).alias(f"_differ{i}") for i, m in enumerate(marks)])
            .filter("_differ0 or _differ1")
            .select(*[qcol(c) for c in batch_cols], qcol(key), F.lit(True).alias("_conflict")))


def failed_batches(rows: DataFrame, batch_cols: list[str], key: str) -> DataFrame:
    """The batches that fail for a key with different rows, one row each."""
    return conflicting_keys(rows, batch_cols, key).select(*[qcol(c) for c in batch_cols]).distinct()


def loadable_batches(rows: DataFrame, batch_cols: list[str], key: str) -> DataFrame:
    """The batches that pass, one row each, found without a dedup of their rows."""
    return (rows.select(*[qcol(c) for c in batch_cols]).distinct()
            .join(F.broadcast(failed_batches(rows, batch_cols, key)), batch_cols, "left_anti"))


def classify_batch_rows(rows: DataFrame, batch_cols: list[str], key: str) -> DataFrame:
    """Deduplicate rows within each batch and label each distinct row.

    Adds ``copies`` (how many input rows the distinct row stands for),
    ``reason`` ('null_key', 'duplicate_key' or null for a loadable row) and
    ``batch_failed`` (true when any key of the batch holds two or more
    different rows). The dedup and the key checks are hash aggregations with
    map-side partial aggregation, so a hot batch or key stays cheap. The
    failed batches are one row each and go to every task: dealt by batch, all
    rows of a large one would meet in one task. Only their rows meet the
    conflicting keys; those of the other batches are shuffled once, by the dedup.
    """
    all_cols = [qcol(c) for c in rows.columns]
    failed = F.broadcast(failed_batches(rows, batch_cols, key))

    def distinct(part: DataFrame) -> DataFrame:
        return part.groupBy(*all_cols).agg(F.count(F.lit(1)).alias("copies"))

    null_key = F.when(qcol(key).isNull(), F.lit("null_key"))
    passed = distinct(rows.join(failed, batch_cols, "left_anti"))
    stopped = (distinct(rows.join(failed, batch_cols, "left_semi"))
               .join(conflicting_keys(rows, batch_cols, key), batch_cols + [key], "left"))
    return (passed.select(*all_cols, "copies", null_key.alias("reason"), F.lit(False).alias("batch_failed"))
            .unionByName(stopped.select(*all_cols, "copies",
                                        null_key.when(F.col("_conflict"), F.lit("duplicate_key")).alias("reason"),
                                        F.lit(True).alias("batch_failed"))))


def batch_summary(classified: DataFrame, batch_cols: list[str], key: str) -> DataFrame:
    """Per batch: rows read, duplicates dropped, null-key rows, conflicting
    keys, status ('loaded' / 'failed') and rows loaded."""
    return (classified.groupBy(*batch_cols).agg(
        F.sum("copies").cast("bigint").alias("rows_read"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("duplicate_rows"),
        F.count_if(F.col("reason") == "null_key").cast("bigint").alias("null_key_rows"),
        F.count_distinct(F.when(F.col("reason") == "duplicate_key", qcol(key))).cast("bigint")
        .alias("conflicting_keys"),
        F.max("batch_failed").alias("_failed"),
        F.count_if(F.col("reason").isNull()).cast("bigint").alias("_ok_rows"),
    ).select(*batch_cols, "rows_read", "duplicate_rows", "null_key_rows", "conflicting_keys",
             F.when(F.col("_failed"), F.lit("failed")).otherwise(F.lit("loaded")).alias("status"),
             F.when(F.col("_failed"), F.lit(0).cast("bigint")).otherwise(F.col("_ok_rows"))
             .alias("rows_loaded")))


# ---------------------------------------------------------------------------
# Unions and audit columns


def audit_columns(df: DataFrame, layer: str, as_of: dt.datetime) -> DataFrame:
    """Stamp one instant per run: ``load_timestamp`` for a stage table, or
    ``update_timestamp``/``effective_from``/``effective_to`` for a fact."""
    if layer == "stage":
        return df.withColumn("load_timestamp", ts_literal(as_of))
    if layer == "fact":
        return df.withColumns({"update_timestamp": ts_literal(as_of),
                               "effective_from": ts_literal(as_of),
                               "effective_to": high_date()})
    raise ValueError(f"unknown layer {layer!r}")


def key_text(keys: list[str]) -> Column:
    return F.concat_ws("_", *[qcol(k).cast("string") for k in keys])


def scd1_load(incoming: DataFrame, keys: list[str], sk_col: str, as_of: dt.datetime) -> DataFrame:
    """Type 1 target: the incoming rows with a key hash and one run instant.

    The caller replaces the whole target with the result in one write; this is
    not an upsert, so keys absent from the input disappear.
    """
    return audit_columns(incoming.withColumn(sk_col, dashed_md5(key_text(keys))), "fact", as_of)


# ---------------------------------------------------------------------------
# SCD type 2


def scd2_current(history: DataFrame) -> DataFrame:
    """The open versions (effective_to is the high date)."""
    return history.filter(F.col("effective_to") == high_date())


def scd2_as_of(history: DataFrame, instant: dt.datetime) -> DataFrame:
    """Versions valid at ``instant``: effective_from <= t < effective_to."""
    t = ts_literal(instant)
    return history.filter((F.col("effective_from") <= t) & (t < F.col("effective_to")))


def detect_changes(incoming: DataFrame, current: DataFrame, keys: list[str],
                   compare_cols: list[str]) -> DataFrame:
    """Label each incoming row 'new', 'changed' or 'unchanged' against the
    open versions, null-safely, and list the differing columns in order."""
    cur = current.select(*[qcol(c) for c in keys + compare_cols]).alias("c")
    inc = incoming.alias("i")
    cond = reduce(lambda a, b: a & b, [F.col(f"i.`{k}`") == F.col(f"c.`{k}`") for k in keys])
    joined = inc.join(cur, cond, "left")
    present = F.col(f"c.`{keys[0]}`").isNotNull()
    diffs = F.filter(F.array(*[F.when(~F.col(f"i.`{c}`").eqNullSafe(F.col(f"c.`{c}`")), F.lit(c))
                               for c in compare_cols]), lambda x: x.isNotNull())
    change = (F.when(~present, F.lit("new"))
              .when(F.size(diffs) > 0, F.lit("changed")).otherwise(F.lit("unchanged")))
    return joined.select(*[F.col(f"i.`{c}`").alias(c) for c in incoming.columns],
                         change.alias("change"),
                         F.when(present, diffs).otherwise(F.array().cast("array<string>"))
                         .alias("changed_columns"))


def scd2_merge(history: DataFrame, incoming: DataFrame, keys: list[str], compare_cols: list[str],
               as_of: dt.datetime, sk_col: str) -> DataFrame:
    """Apply one incoming snapshot to a type 2 history.

    New keys insert a first version (key hash of the business key). A key whose
    compared columns differ null-safely from its open version gets that version
    closed at ``as_of`` and a new one opened (key hash of the business key and
    ``as_of``). Unchanged and absent keys keep their open version; closed
    versions pass through. Re-applying the same snapshot changes nothing.

    Only open versions meet the incoming rows, in one full outer join on the
    business key; each joined row emits one or two versions through a single
    explode, so the input is scanned once.
    """
    cols = [sk_col] + keys + compare_cols + ["update_timestamp", "effective_from", "effective_to"]
    hist = history.select(*[qcol(c) for c in cols])
    closed = hist.filter(F.col("effective_to") != high_date())
    open_ = hist.filter(F.col("effective_to") == high_date())
    inc = incoming.select(*[qcol(c) for c in keys + compare_cols])

    o = open_.alias("o")
    i = inc.alias("i")
    cond = reduce(lambda a, b: a & b, [F.col(f"o.`{k}`") == F.col(f"i.`{k}`") for k in keys])
    joined = o.join(i, cond, "full_outer")
    has_open = F.col(f"o.`{keys[0]}`").isNotNull()
    has_inc = F.col(f"i.`{keys[0]}`").isNotNull()
    same = null_safe_equal(compare_cols, "o", "i")
    changed = has_open & has_inc & ~same
    at = ts_literal(as_of)

    old_version = F.struct(
        F.col(f"o.`{sk_col}`").alias(sk_col),
        *[F.col(f"o.`{c}`").alias(c) for c in keys + compare_cols],
        F.col("o.update_timestamp").alias("update_timestamp"),
        F.col("o.effective_from").alias("effective_from"),
        F.when(changed, at).otherwise(F.col("o.effective_to")).alias("effective_to"),
    )
    business = F.concat_ws("_", *[F.col(f"i.`{k}`").cast("string") for k in keys])
    new_sk = F.when(changed, dashed_md5(F.concat_ws(
        "_", business, F.date_format(at, "yyyy-MM-dd HH:mm:ss")))).otherwise(dashed_md5(business))
    new_version = F.struct(
        new_sk.alias(sk_col),
        *[F.col(f"i.`{c}`").alias(c) for c in keys + compare_cols],
        at.alias("update_timestamp"), at.alias("effective_from"), high_date().alias("effective_to"),
    )
    versions = F.array(F.when(has_open, old_version),
                       F.when(has_inc & (~has_open | changed), new_version))
    merged = (joined.select(F.explode(F.filter(versions, lambda v: v.isNotNull())).alias("v"))
              .select("v.*"))
    return closed.unionByName(merged)


def scd2_backfill(snapshots: DataFrame, keys: list[str], compare_cols: list[str], run_col: str,
                  as_of_col: str, sk_col: str) -> DataFrame:
    """Build a whole type 2 history from a series of snapshots in one pass.

    ``snapshots`` holds every run's incoming rows tagged with ``run_col`` and
    that run's instant ``as_of_col``. Equivalent to applying the runs one by
    one with :func:`scd2_merge`, but with a single shuffle on the business
    key: a row opens a version when it is the key's first row or differs from
    the key's previous present row; a version ends where the next one starts.
    Window partitions hold one key each, so they are as small as the number
    of runs.
    """
    by_key = Window.partitionBy(*[qcol(k) for k in keys]).orderBy(F.col(run_col))
    prev = [F.lag(qcol(c)).over(by_key) for c in compare_cols]
    first = F.lag(F.col(run_col)).over(by_key).isNull()
    same = reduce(lambda a, b: a & b, [qcol(c).eqNullSafe(p) for c, p in zip(compare_cols, prev)])
    starts = (snapshots.withColumn("_first", first).withColumn("_same", same)
              .filter(F.col("_first") | ~F.col("_same")))
    nxt = F.lead(F.col(as_of_col)).over(by_key)
    business = key_text(keys)
    return starts.select(
        F.when(F.col("_first"), dashed_md5(business)).otherwise(dashed_md5(F.concat_ws(
            "_", business, F.date_format(F.col(as_of_col), "yyyy-MM-dd HH:mm:ss")))).alias(sk_col),
        *[qcol(c) for c in keys + compare_cols],
        F.col(as_of_col).alias("update_timestamp"),
        F.col(as_of_col).alias("effective_from"),
        F.coalesce(nxt, high_date()).alias("effective_to"),
    )


def history_laws(history: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that break a type 2 history law, one row per (key, law).

    Laws: 'open_versions' (not exactly one open version), 'overlap' (two
    half-open intervals intersect), 'gap' (a closed version's end is no other
    version's start), 'empty_interval' (from >= to). ``versions`` counts the
    offending versions. Windows are per key, bounded by its version count.
    """
    k = [qcol(c) for c in keys]
    w_all = Window.partitionBy(*k)
    w_ord = Window.partitionBy(*k).orderBy("effective_from", "effective_to")
    w_before = w_ord.rowsBetween(Window.unboundedPreceding, -1)
    h = history.select(*k, "effective_from", "effective_to")
    nonempty = F.col("effective_from") < F.col("effective_to")
    flagged = h.select(
        *k,
        (F.col("effective_to") == high_date()).alias("is_open"),
        (~nonempty).alias("empty"),
        (nonempty & (
            (F.col("effective_from") < F.max(F.when(nonempty, F.col("effective_to"))).over(w_before))
            | (F.lead(F.when(nonempty, F.col("effective_from"))).over(w_ord) < F.col("effective_to"))
        )).alias("overlap"),
        ((F.col("effective_to") != high_date())
         & ~F.array_contains(F.collect_set("effective_from").over(w_all), F.col("effective_to")))
        .alias("gap"),
    )
    per_key = flagged.groupBy(*k).agg(
        F.count_if("is_open").alias("open_n"), F.count(F.lit(1)).alias("all_n"),
        F.count_if(F.coalesce(F.col("overlap"), F.lit(False))).alias("overlap_n"),
        F.count_if("gap").alias("gap_n"), F.count_if("empty").alias("empty_n"))
    laws = F.array(
        F.when(F.col("open_n") != 1, F.struct(F.lit("open_versions").alias("law"),
               F.when(F.col("open_n") > 1, F.col("open_n")).otherwise(F.col("all_n")).alias("versions"))),
        F.when(F.col("overlap_n") > 0, F.struct(F.lit("overlap").alias("law"), F.col("overlap_n").alias("versions"))),
        F.when(F.col("gap_n") > 0, F.struct(F.lit("gap").alias("law"), F.col("gap_n").alias("versions"))),
        F.when(F.col("empty_n") > 0, F.struct(F.lit("empty_interval").alias("law"), F.col("empty_n").alias("versions"))),
    )
    return (per_key.select(*k, F.explode(F.filter(laws, lambda x: x.isNotNull())).alias("l"))
            .select(*k, F.col("l.law").alias("law"), F.col("l.versions").cast("bigint").alias("versions")))


# ---------------------------------------------------------------------------
# Atomic snapshot publishing


_LOG_SCHEMA = T.StructType([
    T.StructField("run", T.IntegerType()),
    T.StructField("path", T.StringType()),
    T.StructField("as_of", T.StringType()),
    T.StructField("committed_at", T.StringType()),
])


class SnapshotTable:
    """A table published as whole snapshots plus an append-only commit log.

    ``publish`` writes the snapshot into a fresh folder and only then appends a
    one-row commit record; readers follow the newest record. A run interrupted
    mid-write leaves an orphan folder that no record names, so nothing of it is
    visible, and a rerun of the same run writes a new folder.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_commits"
        self._commits: list | None = None

    def commits(self) -> list:
        """Commit records, oldest first (one small row per run).

        The log is read once per object and then kept in step with this
        object's own commits (the table has a single writer)."""
        if self._commits is None:
            try:
                rows = self.spark.read.schema(_LOG_SCHEMA).json(self.log_path).collect()
            except Exception as exc:  # no commit folder yet
                if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                    raise
                rows = []
            self._commits = sorted(rows, key=lambda r: (r["run"], r["committed_at"]))
        return list(self._commits)

    def applied_runs(self) -> set[int]:
        return {r["run"] for r in self.commits()}

    def snapshot_path(self, run: int | None = None) -> str | None:
        """Folder of the newest snapshot (or of the given run's last commit)."""
        rows = self.commits()
        if run is not None:
            rows = [r for r in rows if r["run"] == run]
        return rows[-1]["path"] if rows else None

    def read(self, run: int | None = None, schema: T.StructType | None = None) -> DataFrame | None:
        path = self.snapshot_path(run)
        if path is None:
            if schema is None:
                return None
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(path)

    def write_snapshot(self, df: DataFrame, run: int) -> str:
        """Write a snapshot into a fresh folder; it stays invisible until
        :meth:`commit` names it."""
        path = f"{self.root}/snapshots/run={run}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def publish(self, df: DataFrame, run: int, as_of: dt.datetime) -> str:
        """Write a snapshot and commit it: the run becomes visible at once."""
        return self.commit(self.write_snapshot(df, run), run, as_of)

    def commit(self, path: str, run: int, as_of: dt.datetime) -> str:
        row = (run, path, as_of.isoformat(sep=" "), run_instant().isoformat(sep=" "))
        self.commits()
        self.spark.createDataFrame([row], _LOG_SCHEMA).coalesce(1).write.mode("append").json(self.log_path)
        self._commits.append(Row(run=row[0], path=row[1], as_of=row[2], committed_at=row[3]))
        return path


def fact_constraint_violations(history: DataFrame, sk_col: str, keys: list[str],
                               table_name: str = "fact") -> DataFrame:
    """Fact-table violations: a surrogate key used twice ('unique') and a
    business key with two or more open versions ('one_open_version')."""
    dup_sk = (history.groupBy(qcol(sk_col).alias("key_value")).agg(F.count(F.lit(1)).alias("violations"))
              .filter("violations > 1"))
    open_keys = (scd2_current(history).filter(~any_null(keys))
                 .groupBy(F.concat_ws("|", *[qcol(k) for k in keys]).alias("key_value"))
                 .agg(F.count(F.lit(1)).alias("violations")).filter("violations > 1"))
    return (dup_sk.select(F.lit(table_name).alias("table_name"), F.lit("unique").alias("rule"),
                          "key_value", F.col("violations").cast("bigint"))
            .unionByName(open_keys.select(F.lit(table_name).alias("table_name"),
                                          F.lit("one_open_version").alias("rule"), "key_value",
                                          F.col("violations").cast("bigint"))))
