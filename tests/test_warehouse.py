"""Type 2 merges, change detection, history laws and batch checks."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from quarry.operators import warehouse as wh

KEYS = ["k"]
CMP = ["v1", "v2"]
SCHEMA = "k string, v1 string, v2 int"
HIST_SCHEMA = ("sk string, k string, v1 string, v2 int, update_timestamp timestamp_ntz, "
               "effective_from timestamp_ntz, effective_to timestamp_ntz")
T1, T2, T3 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1), dt.datetime(2025, 3, 1)


def merge(spark, hist, rows, at):
    return wh.scd2_merge(hist, spark.createDataFrame(rows, SCHEMA), KEYS, CMP, at, "sk")


def _sorted(df):
    return sorted(df.collect(), key=lambda r: (r["k"], r["effective_from"]))


def test_scd2_edge_cases(spark):
    empty = spark.createDataFrame([], HIST_SCHEMA)
    h1 = merge(spark, empty, [("a", None, 1), ("b", "x", 2), ("c", "y", 3)], T1)
    assert h1.count() == 3 and wh.scd2_current(h1).count() == 3
    # a: unchanged with a null; b: value -> null; c: missing; d: new.
    h2 = merge(spark, h1, [("a", None, 1), ("b", None, 2), ("d", "z", 4)], T2)
    rows = _sorted(h2)
    assert [(r["k"], r["effective_from"], r["effective_to"]) for r in rows] == [
        ("a", T1, wh.HIGH_DATE), ("b", T1, T2), ("b", T2, wh.HIGH_DATE), ("c", T1, wh.HIGH_DATE),
        ("d", T2, wh.HIGH_DATE)]
    first_b = [r for r in rows if r["k"] == "b"]
    assert first_b[0]["sk"] != first_b[1]["sk"]
    # Rerunning the same input changes nothing.
    h3 = merge(spark, h2, [("a", None, 1), ("b", None, 2), ("d", "z", 4)], T2)
    assert _sorted(h3) == rows
    assert wh.history_laws(h3, KEYS).count() == 0


def test_backfill_equals_incremental_merges(spark):
    rnd = random.Random(7)
    runs = []
    for r, at in enumerate([T1, T2, T3], start=1):
        rows = []
        for k in range(30):
            if rnd.random() < 0.2:
                continue  # absent this run
            rows.append((f"k{k}", rnd.choice(["x", "y", None]), rnd.choice([1, 2, None])))
        runs.append((r, at, rows))
    hist = spark.createDataFrame([], HIST_SCHEMA)
    for _, at, rows in runs:
        hist = wh.scd2_merge(hist, spark.createDataFrame(rows, SCHEMA), KEYS, CMP, at, "sk")
    snaps = spark.createDataFrame([(r, at) + row for r, at, rows in runs for row in rows],
                                  "run int, as_of timestamp_ntz, " + SCHEMA)
    back = wh.scd2_backfill(snaps, KEYS, CMP, "run", "as_of", "sk")
    assert _sorted(back.select(*hist.columns)) == _sorted(hist)
    assert wh.history_laws(hist, KEYS).count() == 0


def test_history_laws_report_breaks(spark):
    H = wh.HIGH_DATE
    rows = [("s1", "a", None, 1, T1, T1, H), ("s2", "a", None, 1, T2, T2, H),   # two open versions
            ("s3", "b", None, 1, T1, T1, T3), ("s4", "b", None, 1, T2, T2, H),  # overlap
            ("s5", "c", None, 1, T1, T1, T2), ("s6", "c", None, 1, T3, T3, H),  # gap
            ("s7", "d", None, 1, T2, T2, T2), ("s8", "d", None, 1, T2, T2, H)]  # empty interval
    got = {(r["k"], r["law"]): r["versions"] for r in wh.history_laws(spark.createDataFrame(rows, HIST_SCHEMA), KEYS).collect()}
    assert got[("a", "open_versions")] == 2
    assert got[("b", "overlap")] == 2
    assert got[("c", "gap")] == 1
    assert got[("d", "empty_interval")] == 1


def test_detect_changes_lists_columns(spark):
    cur = spark.createDataFrame([("a", "x", 1), ("b", None, 2)], SCHEMA)
    inc = spark.createDataFrame([("a", "x", 1), ("b", "y", 3), ("c", "z", 1)], SCHEMA)
    got = {r["k"]: (r["change"], r["changed_columns"]) for r in wh.detect_changes(inc, cur, KEYS, CMP).collect()}
    assert got == {"a": ("unchanged", []), "b": ("changed", ["v1", "v2"]), "c": ("new", [])}


def test_batch_classification(spark):
    rows = [("p", 1, "s1", "t"), ("p", 1, "s1", "t"), ("p", 1, None, "u"), ("p", 1, "s2", "v"),
            ("q", 1, "s1", "a"), ("q", 1, "s1", "b"), ("q", 1, "s3", "c")]
    df = spark.createDataFrame(rows, "platform string, extract_no int, show_id string, title string")
    c = wh.classify_batch_rows(df, ["platform", "extract_no"], "show_id")
    summary = {r["platform"]: r for r in wh.batch_summary(c, ["platform", "extract_no"], "show_id").collect()}
    assert (summary["p"]["rows_read"], summary["p"]["duplicate_rows"], summary["p"]["null_key_rows"],
            summary["p"]["status"], summary["p"]["rows_loaded"]) == (4, 1, 1, "loaded", 2)
    assert (summary["q"]["conflicting_keys"], summary["q"]["status"], summary["q"]["rows_loaded"]) == (1, "failed", 0)
    reasons = sorted((r["platform"], r["title"], r["reason"]) for r in c.filter(F.col("reason").isNotNull()).collect())
    assert reasons == [("p", "u", "null_key"), ("q", "a", "duplicate_key"), ("q", "b", "duplicate_key")]


def test_snapshot_table_skips_uncommitted_writes(spark, tmp_path):
    table = wh.SnapshotTable(spark, str(tmp_path / "t"))
    assert table.read() is None and table.applied_runs() == set()
    df = spark.createDataFrame([(1,)], "x int")
    # A folder written without a commit record (an interrupted run) stays invisible.
    df.write.parquet(str(tmp_path / "t" / "snapshots" / "run=1-orphan"))
    assert wh.SnapshotTable(spark, str(tmp_path / "t")).read() is None
    table.publish(df, 1, T1)
    fresh = wh.SnapshotTable(spark, str(tmp_path / "t"))
    assert fresh.applied_runs() == {1} and fresh.read().count() == 1


def test_large_batches_are_not_gathered_in_one_task(spark):
    """Only the join on whole keys deals rows out; flags of batches go to the rows."""
    from quarry.plans import catalog

    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        feed = spark.createDataFrame([], ", ".join(f"`{c}` {'int' if c == 'extract_no' else 'string'}" for c in catalog.FEED_COLUMNS))
        classified = wh.classify_batch_rows(feed, catalog.BATCH_COLS, catalog.FEED_KEY)
        assert classified._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin") == 1
    finally:
        spark.conf.set(limit, before)


def test_rows_that_differ_only_in_where_a_null_stands_conflict(spark):
    rows = [("a", 1, "k", "x", None), ("a", 1, "k", None, "x"), ("b", 1, "k", "x", None), ("b", 1, "k", "x", None),
            ("c", 1, None, "x", None), ("c", 1, None, None, "x")]
    df = spark.createDataFrame(rows, "platform string, extract_no int, show_id string, director string, country string")
    got = wh.classify_batch_rows(df, ["platform", "extract_no"], "show_id").groupBy("platform", "reason", "batch_failed", "copies").count().collect()
    assert {tuple(r) for r in got} == {("a", "duplicate_key", True, 1, 2), ("b", None, False, 2, 1), ("c", "null_key", False, 1, 2)}


def test_history_deals_out_whole_feed_rows_once_before_it_orders_them(spark):
    """The search for failed and loaded batches moves keys, not whole rows."""
    from quarry.plans import catalog

    types = {"extract_no": "int", "extracted_at": "timestamp_ntz", "release_year": "int", "duration_min": "int", "duration_season": "int"}
    feed = spark.createDataFrame([], ", ".join(f"`{c}` {types.get(c, 'string')}" for c in catalog.FEED_COLUMNS))
    plan = catalog.stage_snapshots(feed, [(1, T1)])._jdf.queryExecution().executedPlan().toString()
    assert sum("Exchange hashpartitioning" in line and "description" in line for line in plan.splitlines()) == 1
