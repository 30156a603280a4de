"""Exact quantiles of columns whose values are all different."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.operators import profile
from quarry.operators.clean import trim_outliers_iqr
from quarry.operators.ranges import column_quantiles, exact_quantiles

SHARES = [0.0, 0.25, 0.5, 0.9, 1.0]


def test_quantiles_of_groups_match_numpy(spark):
    rng = np.random.default_rng(6)
    groups = {"a": rng.normal(size=5_000), "b": rng.integers(0, 3, 400) / 7, None: rng.exponential(size=2), "one": np.array([3.5])}
    rows = [(g, i % 2, float(x)) for g, xs in groups.items() for i, x in enumerate(xs)] + [("a", 0, None), ("empty", 1, None)]
    df = spark.createDataFrame(rows, "g string, half int, `x.1` double").repartition(7)
    got = {r["g"]: r["q"] for r in exact_quantiles(df, ["g"], "x.1", SHARES).collect()}
    assert set(got) == set(groups)
    assert all(np.allclose(got[g], np.quantile(xs, SHARES), rtol=1e-14) for g, xs in groups.items())
    halves = {(r["g"], r["half"]): r["q"] for r in exact_quantiles(df, ["g", "half"], "x.1", [0.3]).collect()}
    assert halves["a", 1] == [pytest.approx(np.quantile(groups["a"][1::2], 0.3), rel=1e-14)]


def test_profiles_agree_for_whole_and_continuous_columns(spark):
    rng = np.random.default_rng(7)
    rows = [(int(i), float(i), str(i % 2)) for i in rng.integers(0, 5_000, 900)] + [(99_999, 99_999.0, "1"), (None, None, "0")]
    df = spark.createDataFrame(rows, "i int, x double, c string")
    assert column_quantiles(df, ["i", "x"], SHARES)["i"] == column_quantiles(df, ["i", "x"], SHARES)["x"]
    assert column_quantiles(df.filter("false"), ["i", "x"], SHARES) == {"i": None, "x": None}
    for table in (profile.describe_numeric(df, ["i", "x"]), profile.iqr_report(df, ["i", "x"])):
        whole, continuous = (tuple(r)[1:] for r in sorted(table.collect()))
        assert whole == continuous
    boxes = [{r["label"]: tuple(r)[2:] for r in profile.box_stats(df, [c], "c").collect()} for c in ("i", "x")]
    assert boxes[0] == boxes[1] and len(boxes[0]) == 2
    assert trim_outliers_iqr(df, ["x"]).count() == trim_outliers_iqr(df, ["i"]).count() == 901
