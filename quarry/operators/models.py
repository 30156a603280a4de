"""Model fitting on Spark MLlib and with distributed Newton steps.

Fits take wide DataFrames of numeric feature columns; they assemble the
vector column themselves so callers keep working with named columns.
Iterative fits run on a checkpointed input so that retries after a lost
executor restart from the checkpoint, not from the raw scan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.clean import qcol
from quarry.operators.features import gram_matrix, independent_columns, tree_sum


def assemble(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    safe = {c: f"f{i}" for i, c in enumerate(features)}
    renamed = df.select("*", *[qcol(c).cast("double").alias(safe[c]) for c in features])
    return VectorAssembler(inputCols=[safe[c] for c in features], outputCol=out,
                           handleInvalid="skip").transform(renamed).drop(*safe.values())


def linear_predictor(coefs: dict[str, float], intercept: float) -> Column:
    expr = F.lit(float(intercept))
    for c, b in coefs.items():
        expr = expr + qcol(c).cast("double") * F.lit(float(b))
    return expr


def logistic_probability(coefs: dict[str, float], intercept: float) -> Column:
    """P(label = 1) = 1 / (1 + exp(-(b0 + sum b_i x_i))) as a column expression."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-linear_predictor(coefs, intercept)))


def _normal_two_sided_p(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2.0))


@dataclass
class GlmFit:
    terms: list[str]            # feature names, in fit order
    coefficients: list[float]   # per feature
    intercept: float
    std_errors: list[float]     # per feature, then intercept last
    dropped: list[str]

    def table(self) -> list[dict]:
        rows = []
        names = self.terms + ["intercept"]
        coefs = self.coefficients + [self.intercept]
        for name, b, se in zip(names, coefs, self.std_errors):
            z = b / se if se and se > 0 else None
            rows.append({"term": name, "coefficient": b, "std_error": se, "z": z,
                         "p_value": None if z is None else _normal_two_sided_p(z),
                         "ci_low": b - 1.96 * se if se is not None else None,
                         "ci_high": b + 1.96 * se if se is not None else None, "status": "kept"})
        for name in self.dropped:
            rows.append({"term": name, "coefficient": None, "std_error": None, "z": None, "p_value": None,
                         "ci_low": None, "ci_high": None, "status": "dropped"})
        return rows

    def p_values(self) -> dict[str, float]:
        return {r["term"]: r["p_value"] for r in self.table() if r["status"] == "kept"}

    def probability(self) -> Column:
        return logistic_probability(dict(zip(self.terms, self.coefficients)), self.intercept)


def _newton_pass(data: DataFrame, names: list[str], beta: np.ndarray):
    """One distributed pass at ``beta``: X'WX, the score X'W(y - mu) and the
    weighted deviance, folded per task with NumPy and tree-reduced."""
    p = len(beta)
    b = beta.copy()

    def fold(batches):
        h = np.zeros((p, p))
        g = np.zeros(p)
        dev = 0.0
        for batch in batches:
            x = np.hstack([batch[names].to_numpy(dtype=float), np.ones((len(batch), 1))])
            y = batch["__y"].to_numpy(dtype=float)
            w = batch["__w"].to_numpy(dtype=float)
            eta = x @ b
            mu = 1.0 / (1.0 + np.exp(-eta))
            h += x.T @ (x * (w * mu * (1.0 - mu))[:, None])
            g += x.T @ (w * (y - mu))
            # Binomial deviance, 2 * sum(w * (log(1 + e^eta) - y * eta)), computed stably.
            dev += 2.0 * float(np.sum(w * (np.logaddexp(0.0, eta) - y * eta)))
        return np.concatenate([h.ravel(), g, [dev]])

    total = tree_sum(data, fold, p * p + p + 1)
    return total[:p * p].reshape(p, p), total[p * p:p * p + p], float(total[-1])


def newton_logistic(data: DataFrame, features: list[str], label: str, max_iter: int = 100,
                    tol: float = 1e-8, weight: Column | None = None, l2: float = 0.0,
                    start: np.ndarray | None = None, first_pass: tuple | None = None):
    """Logistic regression with intercept by Newton / IRLS.

    Minimises the weighted deviance / 2 plus ``l2 / 2 * ||coefficients||^2``
    (the intercept is not penalised); ``l2 = 0`` is maximum likelihood.
    Stops when the relative change of the objective falls below ``tol`` (so
    a quasi-separated design stops once the likelihood has settled instead
    of chasing diverging coefficients). Each iteration is one pass over the
    rows. ``first_pass`` may carry (X'WX, score, deviance) already computed
    at the start point. Returns (coefficients, intercept, standard errors
    with the intercept last, iterations).
    """
    names = [f"x{i}" for i in range(len(features))]
    rows = data.select(*[qcol(c).cast("double").alias(n) for c, n in zip(features, names)],
                       qcol(label).cast("double").alias("__y"),
                       (weight if weight is not None else F.lit(1.0)).cast("double").alias("__w")).dropna()
    p = len(features) + 1
    penalty = np.full(p, float(l2))
    penalty[-1] = 0.0
    beta = np.zeros(p) if start is None else np.asarray(start, dtype=float).copy()
    prev = None
    it = 0
    converged = False
    for it in range(1, max_iter + 1):
        if it == 1 and first_pass is not None:
            h, g, dev = first_pass
        else:
            h, g, dev = _newton_pass(rows, names, beta)
        h = h + np.diag(penalty)
        g = g - penalty * beta
        obj = dev / 2.0 + float(np.sum(penalty * beta * beta)) / 2.0
        if prev is not None and abs(prev - obj) / (abs(obj) + 0.1) < tol:
            # The score and Hessian at this point are in hand: one last
            # Newton step costs no pass and squares the remaining error.
            beta = beta + np.linalg.lstsq(h, g, rcond=None)[0]
            converged = True
            break
        beta = beta + np.linalg.lstsq(h, g, rcond=None)[0]
        prev = obj
    if not converged:
        raise RuntimeError(f"the fit has not settled after {max_iter} Newton steps")
    try:
        se = np.sqrt(np.clip(np.diag(np.linalg.inv(h)), 0, None))
    except np.linalg.LinAlgError:
        se = np.full(len(beta), np.nan)
    return [float(x) for x in beta[:-1]], float(beta[-1]), [float(x) for x in se], it


def fit_logistic_glm(train: DataFrame, features: list[str], label: str, drop_degenerate: bool = True,
                     max_iter: int = 100, tol: float = 1e-8, start: GlmFit | None = None) -> GlmFit:
    """Unpenalised binomial GLM with intercept (Newton / IRLS), with standard
    errors from the Fisher information.

    With ``drop_degenerate``, features that are constant on ``train`` or exact
    linear combinations of earlier ones (including the intercept) are dropped
    first, found from one distributed Gram pass.
    """
    dropped: list[str] = []
    kept = list(features)
    first = None
    if drop_degenerate and features and start is None:
        # At coefficients 0 every weight mu (1 - mu) is 1/4, so the first
        # Newton pass yields the Gram matrix X'X (intercept last) for the
        # degeneracy check, and its kept blocks start the fit.
        p_all = len(features)
        names_all = [f"x{i}" for i in range(p_all)]
        rows_all = train.select(*[qcol(c).cast("double").alias(n) for c, n in zip(features, names_all)],
                                qcol(label).cast("double").alias("__y"), F.lit(1.0).alias("__w")).dropna()
        h0, g0, dev0 = _newton_pass(rows_all, names_all, np.zeros(p_all + 1))
        order = [p_all] + list(range(p_all))
        idx = independent_columns((h0 * 4.0)[np.ix_(order, order)])
        keep_idx = sorted(i - 1 for i in idx if i > 0)
        kept = [features[i] for i in keep_idx]
        dropped = [f for i, f in enumerate(features) if i not in set(keep_idx)]
        sel = keep_idx + [p_all]
        first = (h0[np.ix_(sel, sel)], g0[sel], dev0)
    elif drop_degenerate and features:
        g, _ = gram_matrix(train, features, intercept=True)
        idx = independent_columns(g)
        keep_idx = {i - 1 for i in idx if i > 0}
        kept = [f for i, f in enumerate(features) if i in keep_idx]
        dropped = [f for i, f in enumerate(features) if i not in keep_idx]
    init = None
    if start is not None:
        # Warm start from an earlier fit: its coefficient where the term was
        # fitted, else 0.
        known = dict(zip(start.terms, start.coefficients))
        init = np.array([known.get(t, 0.0) for t in kept] + [start.intercept])
    coefs, intercept, ses, _ = newton_logistic(train, kept, label, max_iter, tol, start=init, first_pass=first)
    return GlmFit(kept, coefs, intercept, ses[:-1] + [ses[-1]], dropped)


def backward_eliminate(train: DataFrame, features: list[str], label: str, alpha: float = 0.05,
                       drop_degenerate: bool = False, first_fit: GlmFit | None = None):
    """Refit, dropping every non-intercept term with p > alpha each round,
    until none remains. Returns (final fit, {term: round dropped}, rounds).

    The starting features are expected to be independent (as left by
    :func:`fit_logistic_glm`); subsets of them stay independent, so rounds
    skip the degeneracy check unless asked. ``first_fit``, a fit of exactly
    ``features``, serves as round 1 instead of being fitted again."""
    current = list(features)
    dropped_round: dict[str, int] = {}
    rounds = 0
    while True:
        rounds += 1
        if rounds == 1 and first_fit is not None and first_fit.terms == current:
            fit = first_fit
        else:
            # Each round starts from zero: with quasi-separated terms the
            # stopping point, and so their p-values, depend on the start.
            fit = fit_logistic_glm(train, current, label, drop_degenerate=drop_degenerate)
        for name in fit.dropped:
            dropped_round.setdefault(name, rounds)
        pv = fit.p_values()
        bad = [t for t in fit.terms if pv.get(t) is not None and pv[t] > alpha]
        if not bad:
            return fit, dropped_round, rounds
        for t in bad:
            dropped_round[t] = rounds
        current = [t for t in fit.terms if t not in bad]


def fit_weighted_logistic(train: DataFrame, features: list[str], label: str, c: float = 1.0,
                          balanced: bool = True, max_iter: int = 1000):
    """L2 logistic regression with class weights n / (2 n_class).

    Minimises sum_i w_i loss_i + ||coefficients||^2 / (2C) with an
    unpenalised intercept, by Newton steps (each one pass over the rows), so
    it reaches the exact optimum in a few passes.
    """
    counts = {r[0]: r[1] for r in train.groupBy(qcol(label)).count().collect()}
    n = sum(counts.values())
    weight = F.lit(1.0)
    if balanced:
        weight = F.lit(0.0)
        for cls, cnt in counts.items():
            weight = F.when(qcol(label) == cls, F.lit(n / (2.0 * cnt))).otherwise(weight)
    coefs, intercept, _, _ = newton_logistic(train, features, label, max_iter=max_iter, tol=1e-12,
                                             weight=weight, l2=1.0 / c)
    return dict(zip(features, coefs)), intercept


def fit_gbt(train: DataFrame, features: list[str], label: str, n_trees: int = 20, max_depth: int = 2,
            step: float = 0.1, seed: int = 42):
    data = assemble(train.select(*[qcol(x) for x in features], qcol(label).cast("double").alias("__y")),
                    features)
    gbt = GBTClassifier(featuresCol="features", labelCol="__y", maxIter=n_trees, maxDepth=max_depth,
                        stepSize=step, seed=seed)
    return gbt.fit(data)


def gbt_probability(model, df: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    """Score rows: keep columns plus ``probability`` of class 1."""
    data = assemble(df.select(*[qcol(k) for k in keep], *[qcol(x) for x in features]), features)
    scored = model.transform(data)
    return scored.select(*[qcol(k) for k in keep],
                         vector_to_array(F.col("probability"))[1].alias("probability"))


# ---------------------------------------------------------------------------
# Clustering


def sq_distance(vec: Column, centre: list[float]) -> Column:
    return F.aggregate(F.zip_with(vec, F.array(*[F.lit(float(x)) for x in centre]),
                                  lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x)


def kmeans_fit(df: DataFrame, features: list[str], k: int, seed: int = 42, max_iter: int = 300,
               tol: float = 1e-4, refine_rounds: int = 1000):
    """k-means with MLlib (k-means|| init, Lloyd iterations), then exact Lloyd
    refinement until assignments stop changing, so that each centre is the
    mean of its members and every point is nearest its own centre.

    Returns (assigned DataFrame with ``__cluster`` and ``__dist``, centres); raises
    an error if assignments still change after ``refine_rounds``. Each refinement round is one grouped mean and one projection.
    """
    vec = F.array(*[qcol(c).cast("double") for c in features])
    base = df.withColumn("__v", vec)
    # k-means iterates over its input; keep the assembled vectors cached for
    # the fit (recomputed from the source if an executor is lost).
    vectors = assemble(base, features).select("features").persist()
    try:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features",
                       predictionCol="__cluster").fit(vectors)
    finally:
        vectors.unpersist()
    centres = [list(map(float, c)) for c in model.clusterCenters()]

    def assign(frame, cents):
        dists = F.array(*[sq_distance(F.col("__v"), c) for c in cents])
        best = F.array_position(dists, F.array_min(dists)) - 1
        return frame.withColumn("__cluster", best.cast("int"))

    current = assign(base, centres)
    for _ in range(refine_rounds):
        rows = current.groupBy("__cluster").agg(
            *[F.avg(F.col("__v")[i]).alias(f"m{i}") for i in range(len(features))]).collect()
        new = [list(c) for c in centres]
        for r in rows:
            new[r["__cluster"]] = [float(r[f"m{i}"]) for i in range(len(features))]
        if np.allclose(new, centres, rtol=0, atol=1e-12):
            centres = new
            break
        centres = new
        current = assign(base, centres)
    else:
        raise RuntimeError(f"k-means has not settled after {refine_rounds} rounds")
    dist = F.sqrt(F.element_at(F.array(*[sq_distance(F.col("__v"), c) for c in centres]),
                               F.col("__cluster") + 1))
    return current.withColumn("__dist", dist), centres
