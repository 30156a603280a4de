"""Cleaning operators and their edge cases."""

from __future__ import annotations

from quarry.operators.clean import (check_constraints, dedup_rows, drop_sentinel_rows, filter_caps,
                                    filter_slice, quarantine_null_keys, quartiles, rows_with_nulls,
                                    select_by_type, trim_outliers_iqr)


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (10,)], "x int")
    assert quartiles(df, "x") == (1.75, 5.5)


def test_dedup_and_quarantine_partition_the_input(spark):
    rows = [("a", 1), ("a", 1), (None, 2), (None, 2), ("b", None), ("b", None), ("c", 3)]
    df = spark.createDataFrame(rows, "k string, v int")
    distinct = dedup_rows(df)
    kept, rejected = quarantine_null_keys(distinct, ["k"])
    assert distinct.count() == 4
    def key(r):
        return tuple(repr(v) for v in r)

    assert sorted(kept.union(rejected).collect(), key=key) == sorted(distinct.collect(), key=key)
    assert rejected.collect() == [(None, 2)]
    none_kept, none_rejected = quarantine_null_keys(distinct, [])
    assert none_kept.count() == 4 and none_rejected.count() == 0


def test_trim_keeps_fence_values_and_nulls(spark):
    # 1, 2, 4, 10: q1 1.75, q3 5.5, upper fence 11.125 -> nothing removed;
    # adding 30 moves the fence but keeps the value that sits on it.
    values = [1, 2, 4, 10, 30, None]
    df = spark.createDataFrame([(v,) for v in values], "x int")
    report = []
    out = trim_outliers_iqr(df, ["x"], 1.5, report)
    got = sorted((r[0] is None, r[0] or 0) for r in out.collect())
    assert (True, 0) in got  # null stays
    assert report[0]["removed"] == 1 and report[0]["remaining"] == 5
    on_fence = spark.createDataFrame([(v,) for v in [0, 0, 0, 4, 10]], "x int")
    # q1 0, q3 4, upper fence 10: the value 10 is on the fence and stays.
    assert trim_outliers_iqr(on_fence, ["x"]).count() == 5


def test_trim_recomputes_fences_on_survivors(spark):
    df = spark.createDataFrame([(i, i * i) for i in range(1, 41)] + [(1000, 5)], "a int, b int")
    report = []
    trim_outliers_iqr(df, ["a", "b"], 1.5, report)
    assert report[0]["removed"] == 1  # the 1000 in a
    survivors = [i * i for i in range(1, 41)]
    import numpy as np

    q1, q3 = np.percentile(survivors, [25, 75])
    assert abs(report[1]["q1"] - q1) < 1e-9 and abs(report[1]["q3"] - q3) < 1e-9


def test_sentinels_slices_and_caps(spark):
    df = spark.createDataFrame([("?", 1, 2015), ("x", None, 2016), (None, 5, 2030), ("y", 2, None)],
                               "d string, n int, y int")
    assert drop_sentinel_rows(df, ["d"]).count() == 3
    assert filter_caps(df, {"n": 2}).count() == 2
    assert filter_slice(df, "d", [], "y", 2000, 2020).count() == 0
    assert filter_slice(df, "d", ["x", "y"], "y", 2015, 2016).collect() == [("x", None, 2016)]


def test_rows_with_nulls_and_select_by_type(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("b", None, 2.0)], "s string, i int, f double")
    assert rows_with_nulls(df).count() == 1
    assert select_by_type(df, "integer").columns == ["i"]
    assert select_by_type(df, "float").columns == ["f"]


def test_check_constraints_reports_each_key(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "k string")
    got = sorted(check_constraints(df, "t", unique=["k"], not_null=["k"]).collect(),
                 key=lambda r: r["rule"])
    assert [(r["rule"], r["key_value"], r["violations"]) for r in got] == [("not_null", None, 1), ("unique", "a", 2)]
    clean = spark.createDataFrame([("a",)], "k string")
    assert check_constraints(clean, "t", unique=["k"], not_null=["k"]).count() == 0
