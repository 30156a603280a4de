"""Quality selection by importance resampling.

Two generative models over hashed words and word pairs, one of target texts and
one of all texts, give each document a log ratio: how much likelier it is as a
target text. Adding Gumbel noise and keeping the top k draws k documents without
replacement, in proportion to that ratio.

A few toxic words vanish in the sum over a whole text. So a second ratio, of texts
labelled toxic to harmless ones, judges each text by its strongest passage, and
those above a limit take no part in the draw.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.texts import NOT_SPACE, add_columns, blocks, flat, grams, hash_spans, map_arrow, spans, stored

BUCKETS = 1 << 18
#: Parts of the bucket counts that are added up apart.
RANGES = 16
#: Neighbouring words that are judged together for toxicity.
PASSAGE = 10


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Two buckets, text and (first) word's number of each word and each pair of neighbouring words; A-Z reads as a-z.

    The second bucket, from BUCKETS on, is independent of the first: few features share both.
    """
    data, off = flat(texts)
    start, end = spans(NOT_SPACE[data], off)
    words = hash_spans(data, start, end, fold=True)
    row = np.searchsorted(off, start, "right") - 1
    pairs, at = grams(words, row, 2)
    h, size = np.concatenate([words, pairs]), np.uint64(BUCKETS)
    return (h % size).astype(np.int64), (h // size % size + size).astype(np.int64), np.concatenate([row, row[at]]), np.concatenate([np.arange(len(words)), at])


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """Feature counts of all texts and of the target texts, then how many harmless and how many toxic texts have each.

    ``docs`` has text, _target and _toxic. Each task sends its counts as packed
    arrays, cut into RANGES of buckets that are added up apart. Their size is
    fixed, whatever the corpus has.
    """
    size = 2 * BUCKETS // RANGES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((4, 2 * BUCKETS), np.int64)
        for block in blocks(batches):
            bucket, second, row, _ = features(block["text"])
            sums[0] += np.bincount(bucket, minlength=2 * BUCKETS)
            target = block["_target"].fill_null(False).to_numpy(zero_copy_only=False)
            if target.any():
                sums[1] += np.bincount(bucket[target[row]], minlength=2 * BUCKETS)
            label = block["_toxic"].cast(pa.int8()).fill_null(-1).to_numpy()
            for k in set(label.tolist()) & {0, 1}:
                some = label[row] == k
                for b in (bucket, second):
                    sums[2 + k] += np.bincount(np.unique(row[some] * 2 * BUCKETS + b[some]) % (2 * BUCKETS), minlength=2 * BUCKETS)
        packed = [pa.compress(np.ascontiguousarray(x).tobytes(), "zstd", asbytes=True) for x in np.split(sums, RANGES, axis=1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(RANGES), pa.int32()), pa.array(packed, pa.binary())], names=["range", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for b in batches:
            for at, packed in zip(b["range"].to_pylist(), b["counts"], strict=True):
                total[at] = total.get(at, 0) + np.frombuffer(pa.decompress(packed.as_buffer(), 32 * size, "zstd"), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())], names=["range", "counts"])

    schema = "range int, counts binary"
    out = np.zeros((4, 2 * BUCKETS), np.int64)
    for at, counts in map_arrow(map_arrow(docs.select("text", "_target", "_toxic"), count, schema).repartition(RANGES, "range"), add, schema).collect():
        out[:, at * size:(at + 1) * size] = np.frombuffer(counts, np.int64).reshape(4, size)
    return out


def toxic_weights(harmless: np.ndarray, toxic: np.ndarray, sigmas: float = 6.0) -> np.ndarray:
    """Log ratio of toxic to harmless texts for buckets that toxic ones have clearly more often; 0 for all others."""
    both, share = harmless + toxic, toxic.sum() / max(harmless.sum() + toxic.sum(), 1)
    clear = toxic - both * share > sigmas * np.sqrt(both * share * (1 - share))
    return np.where(clear, np.log((toxic + 1) / (harmless * share / max(1 - share, 1e-9) + 1)), 0.0)


def strongest_passage(weights: np.ndarray, row: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """The largest sum of weights over PASSAGE neighbouring words in each of n texts, of features in ``row`` at word ``at``."""
    heavy = weights > 0
    total = np.concatenate([[0.0], np.cumsum(np.bincount(at, weights, int(at.max()) + 1 if len(at) else 0))])
    first, of = at[heavy], row[heavy]
    # Words are numbered through all texts: a passage ends with its text at the latest.
    last = np.zeros(n, np.int64)
    np.maximum.at(last, row, at + 1)
    out = np.zeros(n)
    np.maximum.at(out, of, total[np.minimum(first + PASSAGE, last[of])] - total[first])
    return out


def log_ratios(raw: np.ndarray, target: np.ndarray, prior: float = 50.0) -> np.ndarray:
    """Log ratio of the target model to the raw one for each bucket; ``prior`` counts draw rare ones to 0."""
    expected = raw * (target.sum() / max(raw.sum(), 1))
    return np.log((target + prior) / (expected + prior))


def top_threshold(scores: DataFrame, column: str, k: int, bins: int = 4096, last: int = 10_000) -> float:
    """The k-th largest value of a column, by ever finer histograms."""
    low, high = scores.agg(F.min(column), F.max(column)).first()
    while True:
        here = scores.filter(F.col(column).between(low, high))
        width = (high - low) / bins
        if width <= abs(high) * 1e-15 or here.count() <= last:
            values = sorted((r[0] for r in here.select(column).orderBy(F.desc(column)).limit(last).collect()), reverse=True)
            return values[min(k, len(values)) - 1]
        place = F.least(F.lit(bins - 1), F.floor((F.col(column) - low) / width))
        for at, n in sorted(((r[0], r["count"]) for r in here.groupBy(place.alias("b")).count().collect()), reverse=True):
            if n >= k:
                # One bin more on each side, for values that rounding puts beyond their bin's edge.
                inner = here.filter(place == at).agg(F.min(column), F.max(column)).first()
                low, high = inner
                break
            k -= n


def resample(docs: DataFrame, target: Column, share: float | None = None, seed: int = 0, toxic: Column | None = None,
             max_toxicity: float = 1.5, labels: DataFrame | None = None, max_labels: int = 100_000) -> DataFrame:
    """Draw the documents that resemble the target texts.

    ``target`` flags the texts to learn from; ``share`` is the share of documents
    to draw, by default all. ``toxic`` tells toxic texts from harmless ones, and is
    null where that is unknown. Where ``labels`` is given, both are columns of it;
    it has rows for labelled doc_ids, and of a repeated one any flag counts. The
    models learn from about ``max_labels`` of those, drawn by a checksum, whose ids
    go to all executors; texts stay where they are. Returns all columns but the text, with log_ratio,
    toxicity (log ratio of the strongest passage), draw (log_ratio with noise that
    depends on ``seed`` and doc_id) and selected. Texts labelled toxic or above
    ``max_toxicity`` are never selected, so fewer than ``share`` are if too few others are left.
    Equal draws at the limit are all selected. Empty and null texts have ratio 0,
    and so has everything when there is no target text; repeated rows fare alike.
    Input columns of the new names are replaced.
    """
    flags = {"_target": target.cast("boolean"), "_toxic": (F.lit(None) if toxic is None else toxic).cast("boolean")}
    if labels is None:
        learnt = docs.withColumns(flags)
    else:
        labels = labels.groupBy("doc_id").agg(*[F.max(c).alias(name) for name, c in flags.items()])
        part = min(1.0, max_labels / max(labels.count(), 1))
        drawn = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) < int(part * (1 << 32)))
        learnt = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id", "left")
    counts = bucket_counts(learnt)
    ratios = docs.sparkSession.sparkContext.broadcast((log_ratios(*counts[:2, :BUCKETS]), toxic_weights(*counts[2:])))

    def weigh(texts: pa.Array) -> list[np.ndarray]:
        bucket, second, row, at = features(texts)
        likeness, toxicity = ratios.value
        return [np.bincount(row, likeness[bucket], len(texts)), strongest_passage(np.minimum(toxicity[bucket], toxicity[second]), row, at, len(texts))]

    scored = add_columns(learnt if labels is None else docs, weigh, [T.StructField("log_ratio", T.DoubleType()), T.StructField("toxicity", T.DoubleType())], keep_text=False)
    if labels is not None:
        scored = scored.join(labels, "doc_id", "left")
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    allowed = (F.col("toxicity") <= max_toxicity) & ~F.coalesce("_toxic", F.lit(False))
    scored = stored(scored.withColumns({"draw": F.col("log_ratio") - F.log(-F.log(uniform)), "_allowed": allowed}).drop(*flags))
    n, n_allowed = scored.agg(F.count(F.lit(1)), F.count_if("_allowed")).first()
    k = min(n if share is None else round(share * n), n_allowed)
    if not k:
        return scored.withColumn("selected", F.lit(False)).drop("_allowed")
    return scored.withColumn("selected", F.col("_allowed") & (F.col("draw") >= top_threshold(scored.filter("_allowed"), "draw", k))).drop("_allowed")
