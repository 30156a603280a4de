"""Language identification by a convolutional network over UTF-8 bytes.

Texts are cut into windows of fixed length. Filters of several widths slide over
a window's byte vectors, each keeps its strongest response, and a softmax layer
turns these into language probabilities. A text's probabilities are the mean of
its windows'. The network is trained here, in NumPy, on labelled texts.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.texts import add_columns, flat

WINDOW = 256
WIDTHS = (2, 3, 4)
_FOLD = np.arange(256)
_FOLD[65:91] += 32


def cut_windows(data: np.ndarray, off: np.ndarray, size: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, padded with zero bytes, and each one's text; an empty text has none."""
    n = -(-np.diff(off) // size)
    text = np.repeat(np.arange(len(n)), n)
    start = off[text] + (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * size
    place = start[:, None] + np.arange(size)
    inside = place < off[text + 1][:, None]
    return np.where(inside, data[np.where(inside, place, 0)], 0).astype(np.uint8), text


class ByteNetwork:
    """Byte vectors, filters of several widths, max pooling, one softmax layer."""

    def __init__(self, labels: list[str], filters: int = 12, depth: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.labels, self.filters = labels, filters
        self.p = {"bytes": rng.normal(0, 0.5, (256, depth)), "out": rng.normal(0, 0.1, (filters * len(WIDTHS), len(labels))), "bias": np.zeros(len(labels))}
        for w in WIDTHS:
            self.p[f"f{w}"] = rng.normal(0, (w * depth) ** -0.5, (w, depth, filters))
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def pooled(self, windows: np.ndarray, places: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each filter's strongest response in each window, not below 0, and where it was."""
        vectors, best, at = self.p["bytes"][_FOLD[windows]], [], []
        for w in WIDTHS:
            last = windows.shape[1] - w + 1
            seen = vectors[:, :last] @ self.p[f"f{w}"][0]
            for k in range(1, w):
                seen += vectors[:, k:k + last] @ self.p[f"f{w}"][k]
            if places:
                at.append(seen.argmax(1))
            best.append(seen.max(1))
        return np.maximum(np.concatenate(best, 1), 0), at

    @functools.cached_property
    def _responses(self) -> dict[tuple[int, int], np.ndarray]:
        """By filter width and place, the responses to every byte, or to every pair of bytes."""
        one = {(w, k): self.p["bytes"][_FOLD] @ self.p[f"f{w}"][k] for w in WIDTHS for k in range(w)}
        return {(w, k): (one[w, k][:, None] + one[w, k + 1]).reshape(65536, -1) if k + 1 < w else one[w, k] for w in WIDTHS for k in range(0, w, 2)}

    def probabilities(self, windows: np.ndarray, batch: int = 64) -> np.ndarray:
        """Language probabilities of each window, from tables instead of products."""
        out = np.zeros((len(windows), len(self.labels)), np.float32)
        for i in range(0, len(windows), batch):
            one = windows[i:i + batch].astype(np.int64)
            two, best = one[:, :-1] * 256 + one[:, 1:], []
            for w in WIDTHS:
                last = one.shape[1] - w + 1
                seen = sum(self._responses[w, k].take((two if k + 1 < w else one)[:, k:k + last], 0) for k in range(0, w, 2))
                best.append(seen.max(1))
            out[i:i + batch] = self._softmax(np.maximum(np.concatenate(best, 1), 0))
        return out

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        z = features @ self.p["out"] + self.p["bias"]
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)

    def _gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        features, at = self.pooled(windows, places=True)
        error = self._softmax(features)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        grad = {"out": features.T @ error, "bias": error.sum(0), "bytes": np.zeros_like(self.p["bytes"])}
        back = (error @ self.p["out"].T) * (features > 0)
        for i, w in enumerate(WIDTHS):
            g, filters = back[:, i * self.filters:(i + 1) * self.filters], self.p[f"f{w}"]
            grad[f"f{w}"] = np.zeros_like(filters)
            for k in range(w):
                seen = _FOLD[np.take_along_axis(windows, at[i] + k, 1)]
                grad[f"f{w}"][k] = np.einsum("bf,bfd->df", g, self.p["bytes"][seen])
                np.add.at(grad["bytes"], seen, g[:, :, None] * filters[k].T)
        return grad

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int = 400, batch: int = 96, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
        """Train with Adam on random batches in which all languages are equally frequent."""
        rng, of = np.random.default_rng(seed), [np.flatnonzero(labels == k) for k in range(len(self.labels))]
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            chosen = np.array([rng.choice(of[k]) for k in rng.integers(0, len(of), batch)])
            seen = windows[chosen]
            # A third of the windows are shortened, as short texts are.
            seen = np.where(np.arange(WINDOW) < np.where(rng.random(batch) < 0.33, rng.integers(16, WINDOW, batch), WINDOW)[:, None], seen, 0)
            for k, g in self._gradients(seen, labels[chosen]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                self.p[k] -= np.float32(rate * (1 - step / (steps + 1))) * (mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
        return self


def labelled_windows(docs: DataFrame, usable: Column, per_label: int, per_text: int) -> tuple[np.ndarray, list[str]]:
    """Windows of up to ``per_label`` texts of each language, ``per_text`` evenly spread ones of each, with their labels."""
    usable = usable & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    # Only ids are ranked; Spark keeps the first of each language in every task before it shuffles them.
    ids = docs.filter(usable).select("doc_id", "lang").withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= per_label).select("doc_id").distinct()
    raw = F.col("text").cast("binary")
    step = F.greatest(F.lit(WINDOW), F.floor(F.length(raw) / per_text)).cast("int")
    pieces = [F.substring(raw, step * k + 1, F.lit(WINDOW)) for k in range(per_text)]
    rows = docs.filter(usable).join(F.broadcast(ids), "doc_id").select("doc_id", "lang", F.array(*pieces).alias("w")).orderBy("doc_id", "lang").collect()
    cut = [(bytes(w).ljust(WINDOW, b"\0"), r.lang) for r in rows for w in r.w if len(w) > 8 or w == r.w[0]]
    return np.frombuffer(b"".join(w for w, _ in cut), np.uint8).reshape(-1, WINDOW), [lang for _, lang in cut]


def train_network(docs: DataFrame, usable: Column, per_label: int = 300, per_text: int = 6) -> ByteNetwork | None:
    """Train on a bounded sample: ``per_label`` texts of each language, chosen by a hash of doc_id.

    None if no usable row has a language and a letter.
    """
    windows, names = labelled_windows(docs, usable, per_label, per_text)
    labels = sorted(set(names))
    return ByteNetwork(labels).fit(windows, np.searchsorted(labels, names)) if labels else None


def identify_language(docs: DataFrame, network: ByteNetwork | None, keep_text: bool = True) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its mean probability over all windows of the whole text.

    A null text and one without a letter are ``und`` with score 0, and so are all
    texts without a network. Only the text decides. Input columns of these names
    are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def predict(texts: pa.Array) -> list:
        if shared.value is None:
            return [pa.nulls(len(texts), pa.string()), np.zeros(len(texts))]
        data, off = flat(texts)
        windows, text = cut_windows(data, off)
        odds = shared.value.probabilities(windows)
        filled = np.bincount(text, minlength=len(texts))
        mean = np.stack([np.bincount(text, odds[:, k], len(texts)) for k in range(odds.shape[1])], 1) / np.maximum(filled, 1)[:, None]
        return [[shared.value.labels[k] for k in mean.argmax(1)], np.clip(mean.max(1), 0, 1)]

    docs = docs.withColumn("_letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    out = add_columns(docs, predict, [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())], keep_text=keep_text)
    known = F.col("_letters") & F.col("lang_pred").isNotNull()
    return out.withColumns({"lang_pred": F.when(known, F.col("lang_pred")).otherwise("und"), "score": F.when(known, F.col("score")).otherwise(0.0)}).drop("_letters")
