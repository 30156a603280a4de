"""Metrics and profiling against brute-force computations on small tables."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from quarry.operators import metrics, profile
from quarry.operators.ranges import exact_median, range_parts


def brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


@pytest.fixture(params=[1, 3, 16])
def ranges(spark, request):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield request.param
    spark.conf.set("spark.sql.shuffle.partitions", before)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_auc_and_curves_match_brute_force(spark, ranges):
    rnd = random.Random(ranges)
    rows = [(rnd.randint(0, 1), float(rnd.choice([0.1, 0.2, 0.25, 0.5, 0.9, 0.95, 1.0]))) for _ in range(200)]
    rows.append((1, 1e9))  # far from all others
    df = spark.createDataFrame(rows, "y int, s double")
    tails = {r["t"]: r for r in metrics.score_tail_counts(df, "y", "s").collect()}
    for t, r in tails.items():
        assert r["tail_pos"] == sum(1 for y, s in rows if s >= t and y == 1)
        assert r["tail_neg"] == sum(1 for y, s in rows if s >= t and y == 0)
    auc = metrics.roc_auc(df, "y", "s").first()
    assert math.isclose(auc["auc"], brute_auc(rows), rel_tol=1e-12)
    roc = metrics.roc_curve(df, "y", "s").collect()
    assert (None, 0.0, 0.0) in [tuple(r) for r in roc] and len(roc) == len(tails) + 1
    pr = metrics.pr_curve(df, "y", "s").collect()
    assert (None, 1.0, 0.0) in [tuple(r) for r in pr]


def test_one_outlying_score_leaves_the_ranges_even(spark, ranges):
    rows = [(k % 2, k / 1000) for k in range(1000)] + [(1, 1e9)]
    cut = range_parts(spark.createDataFrame(rows, "y int, s double"), ["s"]).groupBy("part").agg({"s": "max", "*": "count"}).orderBy("part").collect()
    assert len(cut) == ranges and max(r["count(1)"] for r in cut) <= 2 * 1001 / ranges
    assert [r["max(s)"] for r in cut] == sorted(r["max(s)"] for r in cut)


@pytest.mark.parametrize("values", [[3.0], [1.0, 2.0], [5.0, 1.0, 1.0, None], [0.1] * 50 + [0.7] * 50, [k / 7 for k in range(101)], [None], []])
def test_exact_median(spark, ranges, values):
    got = exact_median(spark.createDataFrame([(v,) for v in values], "x double"), "x")
    known = [v for v in values if v is not None]
    assert got == (float(np.median(known)) if known else None)


def test_ties_and_empty_denominators(spark):
    tied = spark.createDataFrame([(1, 0.3), (0, 0.3), (1, 0.3)], "y int, s double")
    assert metrics.roc_auc(tied, "y", "s").first()["auc"] == 0.5
    none_predicted = spark.createDataFrame([(1, 0), (0, 0)], "y int, p int")
    m = metrics.binary_metrics(none_predicted, "y", "p").first()
    assert (m["accuracy"], m["precision"], m["recall"], m["f1"]) == (0.5, 0.0, 0.0, 0.0)
    cells = {(r["actual"], r["predicted"]): r["rows"] for r in metrics.confusion_matrix(none_predicted, "y", "p").collect()}
    assert cells == {(0, 0): 1, (0, 1): 0, (1, 0): 1, (1, 1): 0}
    report = {r["row_name"]: r for r in metrics.classification_report(none_predicted, "y", "p").collect()}
    assert report["class_0"]["precision"] == 0.5 and report["macro"]["support"] == 2


def test_describe_and_iqr(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (10,), (None,)], "x int")
    d = profile.describe_numeric(df, ["x"]).first()
    assert (d["count"], d["q1"], d["median"], d["q3"]) == (4, 1.75, 3.0, 5.5)
    assert math.isclose(d["std"], float(np.std([1, 2, 4, 10], ddof=1)))
    r = profile.iqr_report(df, ["x"]).first()
    assert (r["upper_fence"], r["above"]) == (11.125, 0)


def test_duplicate_rows_emit_every_extra_copy(spark):
    rows = [("a", None)] * 5 + [("b", 1)] * 2 + [("c", 2)]
    df = spark.createDataFrame(rows, "k string, v int")
    for chunk in (1, 2, 100):
        got = sorted((r["k"], r["v"]) for r in profile.duplicate_rows(df, chunk=chunk).collect())
        assert got == [("a", None)] * 4 + [("b", 1)]


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1, 5, 2), (2, 5, 4), (3, 5, None), (4, 5, 9)], "a int, c int, b int")
    got = {(r["column_a"], r["column_b"]): r["r"] for r in profile.corr_matrix(df, ["a", "c", "b"]).collect()}
    assert got[("a", "a")] == 1.0 and got[("c", "c")] is None and got[("a", "c")] is None
    assert math.isclose(got[("a", "b")], float(np.corrcoef([1, 2, 4], [2, 4, 9])[0, 1]))
    assert got[("a", "b")] == got[("b", "a")]


def test_value_counts_crosstab_and_distinct(spark):
    df = spark.createDataFrame([("x", 0, "?"), ("x", 1, None), ("y", 1, "?"), (None, 0, "z")], "c string, y int, d string")
    vc = {(r["column_name"], r["value"]): (r["rows"], r["share"]) for r in profile.value_counts(df, ["c"]).collect()}
    assert vc == {("c", "x"): (2, 2 / 3), ("c", "y"): (1, 1 / 3)}
    ct = {(r["value"], r["label"]): r["rows"] for r in profile.crosstab_counts(df, ["c"], "y").collect()}
    assert ct == {("x", 0): 1, ("x", 1): 1, ("y", 0): 0, ("y", 1): 1}
    dc = {r["column_name"]: r["distinct_values"] for r in profile.distinct_counts(df).collect()}
    assert dc == {"c": 2, "y": 2, "d": 2}


def test_density_matches_numpy(spark):
    xs0 = [1, 2, 2, 3, 7]
    xs1 = [4, 4, 5]
    df = spark.createDataFrame([(x, 0) for x in xs0] + [(x, 1) for x in xs1], "v int, y int")
    got = {(r["label"], r["grid_index"]): (r["x"], r["density"]) for r in profile.density_by_group(df, ["v"], "y", 11).collect()}
    for label, xs in ((0, xs0), (1, xs1)):
        x = np.array(xs, dtype=float)
        h = x.std(ddof=1) * len(x) ** -0.2
        for i in range(11):
            g = 1 + i * 0.6
            expected = np.exp(-((g - x) ** 2) / (2 * h * h)).sum() / (len(x) * h * math.sqrt(2 * math.pi))
            gx, dens = got[(label, i)]
            assert math.isclose(gx, g) and math.isclose(dens, expected, rel_tol=1e-9)


def test_rate_by_group(spark):
    df = spark.createDataFrame([("a", 1), ("a", 0), ("a", 1), ("b", 1), (None, 1)], "g string, y int")
    got = {r["value"]: r for r in profile.rate_by_group(df, ["g"], "y").collect()}
    assert got["b"]["se"] is None and got["a"]["n"] == 3
    se = float(np.std([1, 0, 1], ddof=1) / math.sqrt(3))
    assert math.isclose(got["a"]["se"], se) and math.isclose(got["a"]["lo"], 2 / 3 - 1.96 * se)
