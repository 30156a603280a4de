"""Batch text retrieval: chunking, embedding, exact nearest neighbours,
prompt assembly and model calls.

Chunking and search are native Spark expressions (higher-order array
functions); Python runs only inside the caller's models, batched over Arrow
with ``mapInPandas`` / ``pandas_udf``.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.clean import qcol
from quarry.session import ship_to_executors

CHUNK_SIZE = 1000
CHUNK_OVERLAP = 200
# Python's str.strip() removes Unicode white space; (?U) gives \s that meaning in Java.
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def _strip(text: Column) -> Column:
    return F.regexp_replace(text, _OUTER_SPACE, "")


def chunk_lines(text: Column, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP,
                sep: str = "\n") -> Column:
    """Array of chunks: whole lines packed greedily into chunks of at most
    ``size`` characters, each new chunk carrying over up to ``overlap``
    characters of trailing lines.

    Empty lines are dropped (lines are not trimmed). When the next line (plus
    one separator) would overflow, the current chunk is emitted and only the
    longest run of its trailing lines that fits within ``overlap`` and still
    leaves room for the next line is kept. A line longer than ``size`` becomes
    its own chunk. Chunks are stripped of outer white space; empty ones are
    skipped. Written as one ``aggregate`` fold, so it runs in the JVM.
    """
    lines = F.filter(F.split(text, sep), lambda s: F.length(s) > 0)
    state0 = F.struct(F.array().cast("array<string>").alias("chunks"),
                      F.array().cast("array<string>").alias("cur"), F.lit(0).alias("tot"))

    def emit(chunks: Column, cur: Column) -> Column:
        chunk = _strip(F.array_join(cur, sep))
        return F.when((F.size(cur) > 0) & (F.length(chunk) > 0),
                      F.concat(chunks, F.array(chunk))).otherwise(chunks)

    def carry(cur: Column, lx: Column) -> Column:
        # Longest suffix of cur with joined length <= overlap whose length
        # plus a separator and the next line fits in size.
        s0 = F.struct(F.array().cast("array<string>").alias("keep"), F.lit(0).alias("len"),
                      F.lit(False).alias("stop"))

        def step(acc, y):
            newlen = F.when(F.size(acc["keep"]) == 0, F.length(y)).otherwise(acc["len"] + 1 + F.length(y))
            ok = (~acc["stop"]) & (newlen <= overlap) & (newlen + 1 + lx <= size)
            return F.struct(F.when(ok, F.concat(F.array(y), acc["keep"])).otherwise(acc["keep"]).alias("keep"),
                            F.when(ok, newlen).otherwise(acc["len"]).alias("len"),
                            (~ok | acc["stop"]).alias("stop"))

        return F.aggregate(F.reverse(cur), s0, step)

    def merge(acc, x):
        lx = F.length(x)
        cur, tot = acc["cur"], acc["tot"]
        sep_len = F.when(F.size(cur) > 0, 1).otherwise(0)
        overflow = (F.size(cur) > 0) & (tot + sep_len + lx > size)
        kept = carry(cur, lx)
        kept_len = kept["len"]
        new_cur = F.when(overflow, F.concat(kept["keep"], F.array(x))).otherwise(F.concat(cur, F.array(x)))
        new_tot = F.when(overflow, F.when(F.size(kept["keep"]) > 0, kept_len + 1 + lx).otherwise(lx)).otherwise(
            tot + sep_len + lx)
        return F.struct(F.when(overflow, emit(acc["chunks"], cur)).otherwise(acc["chunks"]).alias("chunks"),
                        new_cur.alias("cur"), new_tot.alias("tot"))

    return F.aggregate(lines, state0, merge, lambda acc: emit(acc["chunks"], acc["cur"]))


def chunk_text(df: DataFrame, key: str, text: str, size: int = CHUNK_SIZE,
               overlap: int = CHUNK_OVERLAP) -> DataFrame:
    """One row per chunk: (key, chunk_id 0.., chunk). Empty text gives none."""
    return df.select(qcol(key), F.posexplode(chunk_lines(F.coalesce(qcol(text), F.lit("")), size, overlap))
                     .alias("chunk_id", "chunk"))


# ---------------------------------------------------------------------------
# Embedding


def hashed_bag_of_words(dim: int = 16) -> Callable[[list[str]], list[list[float]]]:
    """An offline text encoder: signed hashing of lower-cased word tokens into
    ``dim`` buckets, L2-normalised. Useful without a model; callers pass a
    real sentence encoder with the same batch signature."""
    import re

    token = re.compile(r"\w+", re.UNICODE)

    def encode(texts: list[str]) -> list[list[float]]:
        out = []
        for t in texts:
            v = np.zeros(dim)
            for w in token.findall((t or "").lower()):
                h = zlib.crc32(w.encode("utf-8"))
                v[h % dim] += 1.0 if (h >> 16) & 1 else -1.0
            n = np.linalg.norm(v)
            out.append((v / n if n > 0 else v).astype(np.float32).tolist())
        return out

    return encode


def embed_text(df: DataFrame, text: str, encoder: Callable[[list[str]], list[list[float]]],
               out: str = "embedding") -> DataFrame:
    """Add an ``array<float>`` column from a batch encoder (list of texts ->
    list of vectors), called once per Arrow batch on the executors."""
    from pyspark.sql.functions import pandas_udf

    @pandas_udf(T.ArrayType(T.FloatType()))
    def _encode(texts: pd.Series) -> pd.Series:
        return pd.Series(encoder(texts.fillna("").tolist()))

    ship_to_executors(df.sparkSession)
    return df.withColumn(out, _encode(qcol(text)))


# ---------------------------------------------------------------------------
# Exact nearest neighbours


def sq_l2(a: Column, b: Column) -> Column:
    """Squared Euclidean distance of two float arrays, in double."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.pow(x.cast("double") - y.cast("double"), 2)),
                       F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def knn_l2(queries: DataFrame, vectors: DataFrame, k: int, by: str, query_id: str, item_id: str,
           q_vec: str = "embedding", v_vec: str = "embedding", block: int = 256) -> DataFrame:
    """Exact k nearest items per query by squared L2 distance, within equal ``by``.

    Candidates must have a non-null vector of the query's length. Ties go to
    the smaller item id. Items of each ``by`` value (integer ids, unique per
    ``by``) are packed into blocks of at most ``block`` (id, vector) pairs. Each
    query is dealt to the blocks of its ``by`` value and meets each through an
    equi-join on (by, block), so the blocks of a hot key spread over the tasks.
    It keeps its k best per block with array functions, and the per-block winners
    are ranked once more. Rows grow with queries x blocks, never with query x item
    pairs. Returns (query_id, by, rank, item_id, distance).
    """
    items = (vectors.filter(qcol(v_vec).isNotNull())
             .select(qcol(by).alias("__by"), qcol(item_id).alias("__id"), qcol(v_vec).alias("__v"))
             .dropDuplicates(["__by", "__id"]))
    # Item ids are integers numbered per key, so integer division bounds each
    # block without ranking the items of a key in one task.
    number = F.floor(F.col("__id") / F.lit(block))
    blocks = (items.withColumn("__blk", number).groupBy("__by", "__blk")
              .agg(F.collect_list(F.struct("__id", "__v")).alias("__items")))
    # Block numbers only, one for each ``block`` items.
    numbers = (vectors.filter(qcol(v_vec).isNotNull()).select(qcol(by).alias("__by"), qcol(item_id).alias("__id"))
               .groupBy("__by").agg(F.collect_set(number).alias("__blks")))
    qs = queries.filter(qcol(q_vec).isNotNull()).select(
        qcol(query_id).alias("__q"), qcol(by).alias("__by"), qcol(q_vec).alias("__qv"))
    joined = qs.join(numbers, "__by").withColumn("__blk", F.explode("__blks")).drop("__blks").join(blocks, ["__by", "__blk"])
    cands = F.filter(F.transform(F.col("__items"), lambda it: F.struct(
        F.when(F.size(it["__v"]) == F.size(F.col("__qv")), sq_l2(F.col("__qv"), it["__v"])).alias("d"),
        it["__id"].alias("id"))), lambda c: c["d"].isNotNull())
    best = joined.select("__q", "__by", F.slice(F.array_sort(cands), 1, k).alias("__best"))
    flat = best.select("__q", "__by", F.explode("__best").alias("c")).select(
        "__q", "__by", F.col("c.d").alias("distance"), F.col("c.id").alias("__id"))
    rank = F.row_number().over(Window.partitionBy("__q").orderBy("distance", "__id"))
    return (flat.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select(F.col("__q").alias(query_id), F.col("__by").alias(by), F.col("rank").cast("int"),
                    F.col("__id").alias(item_id), "distance"))


# ---------------------------------------------------------------------------
# Prompts and model calls

PROMPT_INSTRUCTION = ("You are a professional medical assistant. Based only on the following context, "
                      "provide a helpful and accurate answer.")


def build_prompt(context: Column, query: Column) -> Column:
    """The answer prompt: instruction, context, question, answer cue."""
    return F.concat(F.lit("\n" + PROMPT_INSTRUCTION + "\n\nContext:\n"), context,
                    F.lit("\n\nUser Query:\n"), query, F.lit("\n\nAnswer:"))


def call_model_isolated(df: DataFrame, key: str, text: str, model: Callable[[str], str],
                        out: str = "answer", strip: bool = True) -> DataFrame:
    """Call ``model`` once per row on the executors; (key, out, error).

    A failure fills ``error`` with its message for that row only. Results
    are not repeatable, so callers store them before reuse.
    """
    key_type = df.schema[key].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            answers, errors = [], []
            for value in b[text].tolist():
                try:
                    result = model(value)
                    answers.append(result.strip() if strip and result is not None else result)
                    errors.append(None)
                except Exception as exc:
                    answers.append(None)
                    errors.append(str(exc))
            yield pd.DataFrame({key: b[key], out: answers, "error": errors})

    ship_to_executors(df.sparkSession)
    return df.select(qcol(key), qcol(text)).mapInPandas(run, f"{key} {key_type}, {out} string, error string")
