"""Logistic regression on columns with very many categories.

A row is a short list of places and values among all features: one for each
number, and one for the category of each text column. No category becomes a
column of the plan, so a column with a hundred thousand values costs a row no
more than one with two. A Newton step sums, in one pass, only those pairs of
features that occur together in a row; the driver solves the step from them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.clean import qcol
from quarry.operators.features import ScalerFit, fit_categories, fit_standard_scaler
from quarry.session import ship_to_executors

#: Pairs of features that a task sums before it merges them.
HELD_PAIRS = 2_000_000


@dataclass
class FeatureSpace:
    """Standardized numbers, then the categories of each text column in turn, then the constant 1."""

    scaler: ScalerFit
    categories: dict[str, list[str]]

    @property
    def size(self) -> int:
        return len(self.scaler.stats) + sum(map(len, self.categories.values())) + 1

    @property
    def names(self) -> list[tuple[str, str | None]]:
        """Column and category of each feature; numbers have no category, and the constant is last."""
        return [(c, None) for c in self.scaler.stats] + [(c, v) for c, values in self.categories.items() for v in values] + [("intercept", None)]

    def encode(self, df: DataFrame) -> DataFrame:
        """The rows' columns as ``k0``, ``k1``, ... and their ``places`` and ``values``, of the same length in all rows.

        A null number counts as the mean. A null category, or one that the fit
        has not seen, has the value 0.
        """
        numbers = [f"__n{i}" for i in range(len(self.scaler.stats))]
        texts = [f"__c{i}" for i in range(len(self.categories))]
        kept = [f"k{i}" for i in range(len(df.columns))]
        scaled = [x.alias(n) for n, x in zip(numbers, self.scaler.exprs(null_as_zero=True))]
        rows = df.select(*[qcol(c).alias(k) for c, k in zip(df.columns, kept)], *scaled, *[qcol(c).cast("string").alias(n) for n, c in zip(texts, self.categories)])
        known = [pa.array(values, pa.string()) for values in self.categories.values()]
        starts = np.cumsum([len(numbers), *map(len, self.categories.values())])
        width = len(numbers) + len(texts) + 1
        schema = T.StructType([*(T.StructField(k, f.dataType) for k, f in zip(kept, df.schema)), T.StructField("places", T.ArrayType(T.IntegerType())), T.StructField("values", T.ArrayType(T.DoubleType()))])

        def run(batches):
            for batch in batches:
                n = batch.num_rows
                places, values = np.zeros((n, width), np.int32), np.ones((n, width))
                for k, name in enumerate(numbers):
                    places[:, k], values[:, k] = k, batch[name].to_numpy(zero_copy_only=False)
                for k, name in enumerate(texts):
                    at = pc.fill_null(pc.index_in(batch[name], known[k]), -1).to_numpy(zero_copy_only=False)
                    places[:, len(numbers) + k] = np.where(at >= 0, at + starts[k], 0)
                    values[:, len(numbers) + k] = at >= 0
                places[:, -1] = starts[-1]
                ends = pa.array(np.arange(n + 1) * width, pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(x.ravel())) for x in (places, values)]
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *lists], names=schema.names)

        ship_to_executors(df.sparkSession)
        return rows.mapInArrow(run, schema)


def fit_space(df: DataFrame, numbers: Sequence[str], texts: Sequence[str]) -> FeatureSpace:
    """Means, deviations and all categories of the given rows."""
    return FeatureSpace(fit_standard_scaler(df, list(numbers)) if numbers else ScalerFit({}), fit_categories(df, list(texts)) if texts else {})


def _matrix(column: pa.Array, n: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(n, -1)


def newton_sums(rows: DataFrame, size: int, beta: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, float]:
    """One pass over encoded rows with a ``label``: pairs of features with their summed information, the score, and the deviance.

    Sums are keyed by ``size * i + j`` for a pair i <= j; behind those come the score's entries and the deviance.
    """
    def run(batches):
        keys, sums = [], []
        score, deviance, held = np.zeros(size), 0.0, 0

        def merged():
            all_keys, where = np.unique(np.concatenate(keys), return_inverse=True)
            return [all_keys], [np.bincount(where, np.concatenate(sums), len(all_keys))]

        for batch in batches:
            places, values = _matrix(batch["places"], batch.num_rows).astype(np.int64), _matrix(batch["values"], batch.num_rows)
            label = batch["label"].to_numpy(zero_copy_only=False)
            eta = (values * beta[places]).sum(1)
            mean = 1 / (1 + np.exp(-eta))
            score += np.bincount(places.ravel(), (values * (label - mean)[:, None]).ravel(), size)
            deviance += 2 * float(np.sum(np.logaddexp(0, eta) - label * eta))
            left, right = np.triu_indices(places.shape[1])
            i, j = places[:, left], places[:, right]
            product = values[:, left] * values[:, right] * (mean * (1 - mean))[:, None]
            used = product != 0
            keys.append((np.minimum(i, j) * size + np.maximum(i, j))[used])
            sums.append(product[used])
            held += len(sums[-1])
            if held > HELD_PAIRS:
                keys, sums = merged()
                held = 0
        if keys:
            keys, sums = merged()
            keys.append(np.arange(size * size, size * size + size + 1))
            sums.append(np.append(score, deviance))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(sums))], names=["key", "total"])

    found = rows.select("places", "values", "label").mapInArrow(run, "key long, total double").groupBy("key").agg(F.sum("total").alias("total")).toArrow()
    key, total = found["key"].to_numpy(), found["total"].to_numpy()
    rest = np.zeros(size + 1)
    rest[key[key >= size * size] - size * size] = total[key >= size * size]
    pair = key < size * size
    return key[pair] // size, key[pair] % size, total[pair], rest[:-1], float(rest[-1])


def solve_pairs(i: np.ndarray, j: np.ndarray, h: np.ndarray, right: np.ndarray, extra: np.ndarray) -> np.ndarray:
    """x with (H + diag(extra)) x = right, by conjugate gradients; H is symmetric and given by its entries i <= j."""
    size, apart = len(right), i != j
    diagonal = np.bincount(i[~apart], h[~apart], size) + extra
    i, j, h = i[apart], j[apart], h[apart]
    scale = np.where(diagonal > 0, diagonal, 1.0)
    x, residual = np.zeros(size), right.copy()
    ahead = residual / scale
    along, size_now = ahead, residual @ ahead
    for _ in range(20 * size):
        if size_now <= 1e-24 * (right @ (right / scale)):
            break
        moved = diagonal * along + np.bincount(i, h * along[j], size) + np.bincount(j, h * along[i], size)
        step = size_now / (along @ moved)
        x, residual = x + step * along, residual - step * moved
        ahead = residual / scale
        size_now, before = residual @ ahead, size_now
        along = ahead + size_now / before * along
    return x


@dataclass
class WideLogistic:
    space: FeatureSpace
    coefficients: np.ndarray

    def score(self, df: DataFrame, name: str = "probability") -> DataFrame:
        """Add the probability of label 1 to every row."""
        schema, beta = T.StructType([*df.schema.fields, T.StructField(name, T.DoubleType())]), self.coefficients

        def run(batches):
            for batch in batches:
                eta = (_matrix(batch["values"], batch.num_rows) * beta[_matrix(batch["places"], batch.num_rows)]).sum(1)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(1 / (1 + np.exp(-eta)))], names=schema.names)

        return self.space.encode(df).mapInArrow(run, schema)


def fit_wide_logistic(df: DataFrame, numbers: Sequence[str], texts: Sequence[str], label: str, l2: float = 1.0,
                      max_iter: int = 50, tol: float = 1e-10) -> WideLogistic:
    """Fit a 0/1 ``label`` on numbers and text columns of any number of categories.

    Minimises half the deviance plus ``l2 / 2`` times the squared coefficients,
    without the intercept. The penalty keeps categories finite that have only
    one label. Rows without a label don't count. The driver holds one number
    for each pair of features that occur together, at most the squared number
    of columns for each row.
    """
    if l2 <= 0:
        raise ValueError("categories with a single label need a penalty above 0")
    rows = df.filter(qcol(label).isNotNull())
    space = fit_space(rows, numbers, texts)
    labels = rows.select(*[qcol(c) for c in dict.fromkeys([*numbers, *texts])], qcol(label).cast("double").alias("label"))
    rows = space.encode(labels).withColumnRenamed(f"k{len(labels.columns) - 1}", "label").select("places", "values", "label").persist()
    penalty = np.full(space.size, float(l2))
    penalty[-1] = 0.0
    beta, last = np.zeros(space.size), None
    try:
        for _ in range(max_iter):
            i, j, h, score, deviance = newton_sums(rows, space.size, beta)
            value = deviance / 2 + float(penalty @ beta**2) / 2
            beta = beta + solve_pairs(i, j, h, score - penalty * beta, penalty)
            if last is not None and abs(last - value) <= tol * (abs(value) + 0.1):
                return WideLogistic(space, beta)
            last = value
    finally:
        rows.unpersist()
    raise RuntimeError(f"the fit has not settled after {max_iter} Newton steps")
