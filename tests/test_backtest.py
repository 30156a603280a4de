"""The call list judged by what doctors did after it was drawn up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.plans.targeting import ranked_tenths, targeting_list_backtest


def test_ranks_of_equal_scores_follow_the_id(spark):
    scored = [(f"d{i:02}", (i % 4) / 4) for i in range(23)]
    found = {r["doctor_id"]: (r["rank"], r["tenth"]) for r in ranked_tenths(spark.createDataFrame(scored, "doctor_id string, probability double")).collect()}
    ordered = sorted(scored, key=lambda r: (-r[1], r[0]))
    assert found == {d: (i, -(-10 * i // 23)) for i, (d, _) in enumerate(ordered, 1)}


def test_backtest(spark, sf001):
    tenths = {r["tenth"]: r for r in targeting_list_backtest(spark, sf001).collect()}
    assert sorted(tenths) == list(range(1, 11))
    assert tenths[1]["lift"] > tenths[10]["lift"]
    assert all(a["mean_probability"] >= b["mean_probability"] for a, b in zip(list(map(tenths.get, range(1, 10))), map(tenths.get, range(2, 11))))
    sizes = [r["doctors"] for r in tenths.values()]
    assert max(sizes) - min(sizes) <= 1


def test_nothing_known_before_the_cutoff(spark, sf0001):
    assert targeting_list_backtest(spark, sf0001, dt.datetime(2000, 1, 1)).filter(F.col("doctors") > 0).isEmpty()
