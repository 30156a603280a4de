"""Fits on columns with many categories, against one column for each category."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.features import fit_categories, fit_standard_scaler, indicator_name, one_hot_exprs
from quarry.operators.models import newton_logistic
from quarry.operators.wide_categories import fit_wide_logistic


def test_agrees_with_one_column_for_each_category(spark):
    rng = np.random.default_rng(4)
    rows = [(float(x) if x > -1.5 else None, f"g{g}" if g else None, f"t.{t}", int(rng.random() < 1 / (1 + np.exp(-x - g + t))))
            for x, g, t in zip(rng.normal(size=400), rng.integers(0, 4, 400), rng.integers(0, 3, 400))]
    df = spark.createDataFrame(rows, "x double, `g.1` string, places string, y int")
    fit = fit_wide_logistic(df, ["x"], ["g.1", "places"], "y", l2=0.7)
    categories = fit_categories(df, ["g.1", "places"])
    names = ["x"] + [indicator_name(c, v) for c, values in categories.items() for v in values]
    dense = df.select(*fit_standard_scaler(df, ["x"]).exprs(null_as_zero=True), *one_hot_exprs(categories), "y")
    coefficients, intercept, *_ = newton_logistic(dense, names, "y", l2=0.7, tol=1e-12)
    assert [n for n, _ in fit.space.names] == ["x", *["g.1"] * 3, *["places"] * 3, "intercept"]
    assert np.allclose(fit.coefficients, [*coefficients, intercept], atol=1e-6)
    unseen = spark.createDataFrame([(None, "new", None, 1)], df.schema)
    assert fit.score(unseen.drop("places").withColumn("places", F.lit(None).cast("string"))).first()["probability"] == pytest.approx(1 / (1 + np.exp(-intercept)), abs=1e-6)


def test_fifty_thousand_categories(spark):
    df = spark.range(150_000).select(F.concat(F.lit("shop "), F.col("id") % 50_000).alias("shop"), (F.col("id") % 7).cast("double").alias("x"),
                                     (F.pmod(F.xxhash64("id"), F.lit(10)) < F.col("id") % 5 + 2).cast("int").alias("y"))
    fit = fit_wide_logistic(df, ["x"], ["shop"], "y")
    assert len(fit.coefficients) == 50_002
    scored = fit.score(df).cache()
    assert len(scored.columns) == 4
    # At the optimum, what is left of the labels in each shop is its coefficient, times the penalty of 1.
    left = {r[0]: r[1] for r in scored.groupBy("shop").agg(F.sum(F.col("y") - F.col("probability"))).collect()}
    scored.unpersist()
    assert all(abs(left[shop] - b) < 1e-6 for (_, shop), b in zip(fit.space.names[1:-1], fit.coefficients[1:-1]))
    assert abs(sum(left.values())) < 1e-4
