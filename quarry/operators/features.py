"""Feature engineering: scaling, category encodings, feature scoring, splits,
Gram matrices, VIF and PCA.

Fitting collects only model-sized state to the driver (means, ranges,
category lists, a p x p matrix); applying a fit is a projection of column
expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.clean import qcol
from quarry.session import ship_to_executors


@dataclass
class ScalerFit:
    """Per-column (centre, scale) pairs; a zero or missing scale maps to 0."""

    stats: dict[str, tuple[float | None, float | None]]

    def exprs(self, null_as_zero: bool = False) -> list[Column]:
        out = []
        for c, (centre, scale) in self.stats.items():
            x = qcol(c).cast("double")
            if centre is None or scale is None or scale == 0:
                v = F.when(x.isNotNull() | F.lit(null_as_zero), F.lit(0.0))
            else:
                v = (x - F.lit(centre)) / F.lit(scale)
                if null_as_zero:
                    v = F.coalesce(v, F.lit(0.0))
            out.append(v.alias(c))
        return out


def fit_standard_scaler(df: DataFrame, cols: list[str]) -> ScalerFit:
    """Mean and population standard deviation of each column (nulls skipped)."""
    row = df.agg(*[F.avg(qcol(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
                 *[F.stddev_pop(qcol(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    return ScalerFit({c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(cols)})


def fit_minmax_scaler(df: DataFrame, cols: list[str]) -> ScalerFit:
    """(min, max - min) of each column: applying maps values into [0, 1]."""
    row = df.agg(*[F.min(qcol(c).cast("double")).alias(f"lo{i}") for i, c in enumerate(cols)],
                 *[F.max(qcol(c).cast("double")).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
    stats = {}
    for i, c in enumerate(cols):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        stats[c] = (lo, None if lo is None else hi - lo)
    return ScalerFit(stats)


def fit_categories(df: DataFrame, cols: list[str]) -> dict[str, list]:
    """Sorted distinct non-null values of each column.

    The distinct step is a two-level aggregation over a (column, value) melt;
    only the category lists reach the driver. Each category becomes a column.
    """
    melted = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("k"), qcol(c).cast("string").alias("v")) for c in cols])).alias("s"))
    distinct = melted.select("s.k", "s.v").filter(F.col("v").isNotNull()).distinct()
    rows = distinct.collect()
    out: dict[str, list] = {c: [] for c in cols}
    for r in rows:
        out[r["k"]].append(r["v"])
    return {c: sorted(v) for c, v in out.items()}


def indicator_name(col: str, value: str) -> str:
    return f"{col}_{value}"


def one_hot_exprs(categories: dict[str, list], drop_first: bool = False) -> list[Column]:
    """0/1 indicator per fitted category, named '<col>_<value>'.

    A null or unseen value gives all zeros. With ``drop_first`` the first
    category in ascending order is left out (dummy coding).
    """
    out = []
    for c, values in categories.items():
        for v in (values[1:] if drop_first else values):
            out.append(F.when(qcol(c).cast("string") == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0))
                       .alias(indicator_name(c, v)))
    return out


def anova_f_scores(long_df: DataFrame, entity: str, feature: str, value: str, labels: DataFrame,
                   label: str) -> DataFrame:
    """One-way ANOVA F of each feature against a binary label (long input).

    F = (SS_between / (k - 1)) / (SS_within / (n - k)) with k = 2 classes;
    null when the feature is constant within both classes. Per (feature,
    class) count, mean and population variance are one grouped aggregation.
    """
    joined = long_df.join(labels.select(entity, label), entity)
    per = joined.groupBy(feature, label).agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("m"),
                                             F.var_pop(value).alias("v"))
    tot = per.groupBy(feature).agg(
        F.sum("n").alias("total_n"), (F.sum(F.col("n") * F.col("m")) / F.sum("n")).alias("grand"),
        F.count(F.lit(1)).alias("classes"))
    j = per.join(tot, feature)
    agg = j.groupBy(feature).agg(
        F.sum(F.col("n") * F.pow(F.col("m") - F.col("grand"), 2)).alias("ssb"),
        F.sum(F.col("n") * F.col("v")).alias("ssw"), F.first("total_n").alias("total_n"),
        F.first("classes").alias("classes"))
    k, n = F.col("classes"), F.col("total_n")
    f = F.when((F.col("ssw") > 0) & (k > 1) & (n > k),
               (F.col("ssb") / (k - 1)) / (F.col("ssw") / (n - k)))
    return agg.select(F.col(feature).alias("feature"), f.alias("f_score"))


def tree_sum(df: DataFrame, fold, size: int) -> np.ndarray:
    """Sum one NumPy vector of ``size`` values per task, computed by
    ``fold(batches) -> ndarray`` over the task's Arrow batches.

    Each task emits a single binary row; the rows are combined with a tree
    reduction on the executors (depth 2), so the driver receives one vector
    whatever the number of partitions.
    """
    ship_to_executors(df.sparkSession)

    def emit(batches):
        yield pd.DataFrame({"blob": [np.asarray(fold(batches), dtype=float).tobytes()]})

    blobs = df.mapInPandas(emit, "blob binary").rdd.map(lambda r: np.frombuffer(r[0], dtype=float))
    return blobs.treeAggregate(np.zeros(size), lambda a, b: a + b, lambda a, b: a + b, depth=2)


def gram_matrix(df: DataFrame, cols: list[str], intercept: bool = False) -> tuple[np.ndarray, int]:
    """X'X of the listed columns (optionally with a leading column of ones),
    and the row count. Rows with a null in any column are skipped.

    Each task folds its rows into a p x p partial sum with NumPy over Arrow
    batches; partials are tree-reduced, so only p^2 numbers reach the driver.
    """
    p = len(cols) + (1 if intercept else 0)
    names = [f"x{i}" for i in range(len(cols))]
    data = df.select(*[qcol(c).cast("double").alias(n) for c, n in zip(cols, names)]).dropna()

    def fold(batches):
        g = np.zeros((p, p))
        n = 0
        for b in batches:
            x = b[names].to_numpy(dtype=float)
            if intercept:
                x = np.hstack([np.ones((x.shape[0], 1)), x])
            g += x.T @ x
            n += x.shape[0]
        return np.append(g.ravel(), n)

    total = tree_sum(data, fold, p * p + 1)
    return total[:-1].reshape(p, p), int(total[-1])


def independent_columns(gram: np.ndarray, tol: float = 1e-10) -> list[int]:
    """Indexes of columns that are not (numerically) linear combinations of
    earlier kept columns, by incremental Cholesky on the Gram matrix."""
    kept: list[int] = []
    for j in range(gram.shape[0]):
        gjj = gram[j, j]
        if gjj <= 0:
            continue
        if kept:
            gkk = gram[np.ix_(kept, kept)]
            gkj = gram[kept, j]
            coef = np.linalg.solve(gkk, gkj)
            resid = gjj - gkj @ coef
        else:
            resid = gjj
        if resid > tol * gjj:
            kept.append(j)
    return kept


def vif_from_gram(gram: np.ndarray) -> list[float | None]:
    """VIF_i = G_ii * (G^-1)_ii of an uncentred Gram matrix.

    None for features that take part in a linear dependence. For the others, any
    independent set of the rest spans the same space, so the pseudo-inverse of the
    scaled matrix gives their value.
    """
    size = np.sqrt(np.diag(gram))
    used = np.flatnonzero(size > 0)
    scaled = gram[np.ix_(used, used)] / np.outer(size[used], size[used])
    values, vectors = np.linalg.eigh(scaled)
    dependent = values <= 1e-12 * max(values.max(initial=0.0), 1.0)
    involved = (np.abs(vectors[:, dependent]) > 1e-6).any(axis=1)
    inverse = np.linalg.pinv(scaled, rcond=1e-12, hermitian=True)
    out: list[float | None] = [None] * gram.shape[0]
    for k, i in enumerate(used):
        if not involved[k]:
            out[i] = float(inverse[k, k])
    return out


@dataclass
class PcaFit:
    features: list[str]
    mean: np.ndarray
    components: np.ndarray  # k x p, rows are unit eigenvectors
    explained: list[float]

    def exprs(self) -> list[Column]:
        out = []
        for r in range(self.components.shape[0]):
            terms = [(qcol(c).cast("double") - F.lit(float(m))) * F.lit(float(w))
                     for c, m, w in zip(self.features, self.mean, self.components[r])]
            expr = terms[0]
            for t in terms[1:]:
                expr = expr + t
            out.append(expr.alias(f"pc{r + 1}"))
        return out


def fit_pca(df: DataFrame, cols: list[str], k: int = 2) -> PcaFit:
    """Principal components of the centred columns.

    The covariance comes from one distributed Gram pass (with a ones column
    for the sums); the p x p eigen-decomposition runs on the driver. Each
    component is signed so its largest-magnitude loading is positive.
    """
    g, n = gram_matrix(df, cols, intercept=True)
    sums = g[0, 1:]
    mean = sums / n
    cov = (g[1:, 1:] - n * np.outer(mean, mean)) / (n - 1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    comps = []
    for r in range(k):
        v = vecs[:, r]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append(v)
    total = float(np.sum(np.clip(vals, 0, None)))
    explained = [float(vals[r] / total) if total > 0 else None for r in range(k)]
    return PcaFit(list(cols), mean, np.array(comps), explained)


def to_long(df: DataFrame, ids: list[str], cols: list[str], name: str = "feature",
            value: str = "value") -> DataFrame:
    """Melt feature columns into (ids..., feature, value) doubles."""
    casted = df.select(*[qcol(c) for c in ids], *[qcol(c).cast("double").alias(c) for c in cols])
    return casted.unpivot(ids, cols, name, value)


def save_fit(spark, state: dict, path: str) -> None:
    """Store fitted state (scaler statistics, category lists) as a one-row
    JSON table, so a later job applies the same fit to unseen rows."""
    import json

    spark.createDataFrame([(json.dumps(state),)], "state string").coalesce(1).write.mode("overwrite").json(path)


def load_fit(spark, path: str) -> dict:
    import json

    return json.loads(spark.read.json(path).first()["state"])


def scaler_state(fit: ScalerFit) -> dict:
    return {c: list(v) for c, v in fit.stats.items()}


def scaler_from_state(state: dict) -> ScalerFit:
    return ScalerFit({c: (v[0], v[1]) for c, v in state.items()})
