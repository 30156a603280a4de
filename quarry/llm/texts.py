"""Shared helpers: texts of an Arrow batch as flat byte arrays, in bounded blocks.

Text columns reach Python as Arrow batches. Helpers here cut each batch into
blocks of bounded text size, and view a block as one byte array with document
offsets, so that NumPy can work on all its words at once. A null text is an
empty one everywhere. Only a single row larger than the bound makes a block
larger than it.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quarry.session import new_run_dir, ship_to_executors

BLOCK_BYTES, BATCH_BYTES = 2 << 20, 8 << 20
#: White space that parts words: space, tab, line feed, vertical tab, form feed, return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

_RANDOM = np.random.default_rng(20240607)
_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes one after the other, and each row's offsets in them."""
    a = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    a = a.cast(pa.large_binary())
    off = np.frombuffer(a.buffers()[1], np.int64)[a.offset:a.offset + len(a) + 1]
    if not len(off):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    body = a.buffers()[2]
    data = np.frombuffer(body, np.uint8)[off[0]:off[-1]] if body is not None and off[-1] > off[0] else np.zeros(0, np.uint8)
    return data, off - off[0]


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of at most ``limit`` text bytes, a row at least."""
    for batch in batches:
        _, off = flat(batch[text])
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(off, off[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def give_back_memory() -> None:
    """Give freed memory back to the system: Arrow's, and NumPy's where the C library has a call for it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def map_arrow(df: DataFrame, fn: Callable, schema: T.StructType | str) -> DataFrame:
    """``mapInArrow`` with this package available to the workers.

    Sets the session's byte limit of an Arrow batch to BATCH_BYTES, so that
    long texts don't pile up in a worker. Workers outlive their tasks, so each
    task gives the memory it has freed back to the system at its end.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from fn(batches)
        give_back_memory()

    ship_to_executors(df.sparkSession)
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df.mapInArrow(run, schema)


def stored(df: DataFrame) -> DataFrame:
    """Write a table to the session's shared folder and read it back.

    What follows starts from the files, also after executors are lost.
    """
    folder = new_run_dir(df.sparkSession, "corpus")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def add_columns(df: DataFrame, compute: Callable[[pa.Array], list], fields: list[T.StructField], text: str = "text", keep_text: bool = True) -> DataFrame:
    """Append columns computed from a text column, a block of rows at a time.

    ``compute`` gets the text column of a block and returns one array for each
    field. Input columns with the name of a new one are replaced.
    """
    new = {f.name for f in fields}
    kept = [f for f in df.schema.fields if f.name not in new and (keep_text or f.name != text)]
    df = df.select(*[f"`{c}`" for c in dict.fromkeys([f.name for f in kept] + [text])])
    schema = T.StructType(kept + fields)
    names, types = [f.name for f in kept], [f.type for f in to_arrow_schema(T.StructType(fields))]

    def run(batches):
        for block in blocks(batches, text):
            made = [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(compute(block[text]), types, strict=True)]
            yield pa.RecordBatch.from_arrays([block[n] for n in names] + made, names=schema.names)

    return map_arrow(df, run, schema)


def per_row(flags: np.ndarray, off: np.ndarray) -> np.ndarray:
    """Sum of the flags (one for each byte) in each row."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[off[1:]] - total[off[:-1]]


def spans(inside: np.ndarray, off: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of flagged bytes; none crosses rows."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    before, after = np.concatenate([[False], inside[:-1]]), np.concatenate([inside[1:], [False]])
    edges = off[(off > 0) & (off < len(inside))]
    before[edges], after[edges - 1] = False, False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are disjoint, in order and not empty.

    ``fold`` reads A-Z as a-z.
    """
    if not len(start):
        return np.zeros(0, np.uint64)
    size = end - start
    first = np.concatenate([[0], np.cumsum(size)[:-1]])
    within = np.arange(int(size.sum())) - np.repeat(first, size)
    powers = np.cumprod(np.full(int(size.max()), _STEP, np.uint64))
    values = (_FOLDED if fold else _CODES)[data[np.repeat(start, size) + within]] * powers[within]
    return mix(np.add.reduceat(values, first) + size.astype(np.uint64))


def grams(words: np.ndarray, row: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of n words within a row, and the position of its first word."""
    if len(words) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    last = len(words) - n + 1
    at = np.flatnonzero(row[:last] == row[n - 1:])
    h = np.full(len(at), n, np.uint64)
    for k in range(n):
        h = mix(h * _STEP + words[at + k])
    return h, at


def split(parts: np.ndarray, n: int, *columns: np.ndarray) -> tuple[np.ndarray, list[list[bytes]]]:
    """Deal rows out to parts: those used, and of each the rows' columns as bytes."""
    order = np.argsort(parts, kind="stable")
    edges = np.searchsorted(parts[order], np.arange(n + 1))
    used = np.flatnonzero(np.diff(edges))
    return used, [[c[edges[p]:edges[p + 1]].tobytes() for p in used] for c in (x[order] for x in columns)]
