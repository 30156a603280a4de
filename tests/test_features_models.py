"""Feature fits and models checked against NumPy on small planted data."""

from __future__ import annotations

import math

import numpy as np

from quarry.operators import features as fe
from quarry.operators import models as mo


def test_scalers_map_constant_columns_to_zero(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0), (None, 5.0)], "a double, c double")
    std = fe.fit_standard_scaler(df, ["a", "c"])
    rows = df.select(*std.exprs(null_as_zero=True)).collect()
    assert [r["a"] for r in rows] == [-1.0, 1.0, 0.0] and [r["c"] for r in rows] == [0.0, 0.0, 0.0]
    mm = fe.fit_minmax_scaler(df, ["a", "c"])
    rows = df.select(*mm.exprs()).collect()
    assert [r["a"] for r in rows] == [0.0, 1.0, None] and [r["c"] for r in rows] == [0.0, 0.0, 0.0]


def test_one_hot_and_dummies_ignore_unseen(spark):
    fit = spark.createDataFrame([("a",), ("b",), ("c",)], "x string")
    cats = fe.fit_categories(fit, ["x"])
    apply = spark.createDataFrame([("a",), ("z",), (None,)], "x string")
    hot = [tuple(r) for r in apply.select(*fe.one_hot_exprs(cats)).collect()]
    assert hot == [(1.0, 0.0, 0.0), (0.0, 0.0, 0.0), (0.0, 0.0, 0.0)]
    dummies = apply.select(*fe.one_hot_exprs(cats, drop_first=True))
    assert dummies.columns == ["x_b", "x_c"] and [tuple(r) for r in dummies.collect()][:2] == [(0.0, 0.0)] * 2


def test_anova_f_matches_formula(spark):
    rng = np.random.default_rng(3)
    n = 60
    y = rng.integers(0, 2, n)
    x = rng.normal(size=n) + y
    long = spark.createDataFrame([(i, "f", float(x[i])) for i in range(n)] + [(i, "k", 1.0) for i in range(n)],
                                 "id int, feature string, value double")
    labels = spark.createDataFrame([(i, int(y[i])) for i in range(n)], "id int, label int")
    got = {r["feature"]: r["f_score"] for r in fe.anova_f_scores(long, "id", "feature", "value", labels, "label").collect()}
    groups = [x[y == c] for c in (0, 1)]
    grand = x.mean()
    ssb = sum(len(g) * (g.mean() - grand) ** 2 for g in groups)
    ssw = sum(((g - g.mean()) ** 2).sum() for g in groups)
    assert math.isclose(got["f"], (ssb / 1) / (ssw / (n - 2)), rel_tol=1e-9)
    assert got["k"] is None


def test_gram_vif_and_collinearity(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(80, 3))
    x[:, 2] = x[:, 0] + 0.5 * x[:, 1] + rng.normal(scale=0.3, size=80)
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double").repartition(3)
    g, n = fe.gram_matrix(df, ["a", "b", "c"])
    assert n == 80 and np.allclose(g, x.T @ x)
    vifs = fe.vif_from_gram(g)
    for i in range(3):
        others = np.delete(x, i, axis=1)
        coef, *_ = np.linalg.lstsq(others, x[:, i], rcond=None)
        resid = x[:, i] - others @ coef
        r2 = 1 - (resid @ resid) / (x[:, i] @ x[:, i])
        assert math.isclose(vifs[i], 1 / (1 - r2), rel_tol=1e-8)
    dup = np.hstack([np.ones((4, 1)), np.array([[1.0, 2.0], [2.0, 4.0], [3.0, 6.0], [4.0, 8.1]])])
    assert fe.independent_columns(dup.T @ dup) == [0, 1, 2]
    exact = np.hstack([np.ones((4, 1)), np.array([[1.0, 2.0], [2.0, 4.0], [3.0, 6.0], [4.0, 8.0]])])
    assert fe.independent_columns(exact.T @ exact) == [0, 1]


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(50, 4)) @ np.diag([3.0, 2.0, 1.0, 0.5])
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double, d double")
    fit = fe.fit_pca(df, ["a", "b", "c", "d"], 2)
    vals, vecs = np.linalg.eigh(np.cov(x.T))
    order = np.argsort(vals)[::-1]
    for r in range(2):
        v = vecs[:, order[r]]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert np.allclose(fit.components[r], v, atol=1e-8)
        assert math.isclose(fit.explained[r], vals[order[r]] / vals.sum(), rel_tol=1e-9)
    proj = np.array([list(r) for r in df.select(*fit.exprs()).collect()])
    assert np.allclose(proj, (x - x.mean(0)) @ fit.components.T, atol=1e-8)


def newton_logistic(x, y, iters=50):
    X = np.hstack([x, np.ones((len(x), 1))])
    b = np.zeros(X.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ b))
        W = p * (1 - p)
        b += np.linalg.solve(X.T @ (X * W[:, None]), X.T @ (y - p))
    p = 1 / (1 + np.exp(-X @ b))
    cov = np.linalg.inv(X.T @ (X * (p * (1 - p))[:, None]))
    return b, np.sqrt(np.diag(cov))


def test_glm_matches_newton_and_drops_degenerate_features(spark):
    rng = np.random.default_rng(11)
    n = 400
    x = rng.normal(size=(n, 2))
    y = (rng.random(n) < 1 / (1 + np.exp(-(0.5 + 1.5 * x[:, 0] - x[:, 1])))).astype(int)
    rows = [(float(a), float(b), 1.0, float(2 * a), int(t)) for (a, b), t in zip(x, y)]
    df = spark.createDataFrame(rows, "a double, b double, k double, a2 double, y int")
    fit = mo.fit_logistic_glm(df, ["a", "b", "k", "a2"], "y")
    assert fit.terms == ["a", "b"] and fit.dropped == ["k", "a2"]
    beta, se = newton_logistic(x, y)
    assert np.allclose(fit.coefficients + [fit.intercept], beta, rtol=1e-6)
    assert np.allclose(fit.std_errors, se, rtol=1e-5)
    table = {r["term"]: r for r in fit.table()}
    assert table["k"]["status"] == "dropped" and table["a"]["p_value"] < 0.05


def test_kmeans_laws(spark):
    rng = np.random.default_rng(4)
    pts = np.vstack([rng.normal(c, 0.5, (20, 2)) for c in (0, 5, 10)])
    df = spark.createDataFrame([(i, float(p[0]), float(p[1])) for i, p in enumerate(pts)], "id int, x double, y double")
    assigned, centres = mo.kmeans_fit(df, ["x", "y"], 3)
    rows = assigned.select("id", "__cluster", "__dist").collect()
    cents = np.array(centres)
    for r in rows:
        d = np.sqrt(((cents - pts[r["id"]]) ** 2).sum(1))
        assert d[r["__cluster"]] <= d.min() + 1e-9 and math.isclose(r["__dist"], d[r["__cluster"]], rel_tol=1e-9)
    for c in range(3):
        members = pts[[r["id"] for r in rows if r["__cluster"] == c]]
        assert np.allclose(members.mean(0), cents[c], atol=1e-9)


def test_fitted_state_survives_save_and_load(spark, tmp_path):
    train = spark.createDataFrame([(1.0, "a"), (3.0, "b")], "x double, c string")
    unseen = spark.createDataFrame([(2.0, "b"), (5.0, "z")], "x double, c string")
    scaler = fe.fit_standard_scaler(train, ["x"])
    cats = fe.fit_categories(train, ["c"])
    fe.save_fit(spark, {"scaler": fe.scaler_state(scaler), "categories": cats}, str(tmp_path / "fit"))
    state = fe.load_fit(spark, str(tmp_path / "fit"))
    again = fe.scaler_from_state(state["scaler"])
    before = unseen.select(*scaler.exprs(), *fe.one_hot_exprs(cats)).collect()
    after = unseen.select(*again.exprs(), *fe.one_hot_exprs(state["categories"])).collect()
    assert before == after == [(0.0, 0.0, 1.0), (3.0, 0.0, 0.0)]


def test_balanced_l2_logistic_reaches_the_optimum(spark):
    rng = np.random.default_rng(21)
    n = 300
    x = rng.normal(size=(n, 3))
    y = (rng.random(n) < 1 / (1 + np.exp(-(-1.0 + 2 * x[:, 0] - x[:, 2])))).astype(int)
    df = spark.createDataFrame([tuple(map(float, r)) + (int(t),) for r, t in zip(x, y)],
                               "a double, b double, c double, y int")
    coefs, b0 = mo.fit_weighted_logistic(df, ["a", "b", "c"], "y", c=1.0)
    beta = np.array([coefs["a"], coefs["b"], coefs["c"]])
    w = np.where(y == 1, n / (2.0 * y.sum()), n / (2.0 * (n - y.sum())))
    mu = 1 / (1 + np.exp(-(x @ beta + b0)))
    grad_coef = x.T @ (w * (y - mu)) - beta
    grad_intercept = np.sum(w * (y - mu))
    assert np.abs(grad_coef).max() < 1e-8 and abs(grad_intercept) < 1e-8


def test_calibration_bands_cover_the_test_split(spark, sf001):
    from quarry.plans import readmission as r

    study_bands = r.readmission_calibration(spark, sf001).collect()
    assert sum(b["encounters"] for b in study_bands) > 0
    for b in study_bands:
        assert b["band_low"] <= b["mean_probability"] <= b["band_high"]
        assert 0.0 <= b["observed_rate"] <= 1.0
