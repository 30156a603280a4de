"""Remove long byte strings that an earlier document already has.

Suffixes are sorted shard by shard, and the shards' Burrows-Wheeler transforms are
merged: starting from the shards one after the other, each round sorts the
interleave stably by the symbols before the suffixes, which orders it by so many
more symbols. Where neighbours part tells the length of their common prefix, and
what is still together at the window's length is a repeated interval. No suffix is
compared again.

Only texts that can share a window need to meet. Every window of 50 bytes has an
anchor, its 20-byte string with the smallest hash, so equal windows have equal
anchors. First only hashes of anchors are dealt out, to learn which occur in more
than one place. Then the pieces of text around those are dealt by anchor, equal
pieces once, and each task merges the transforms of its pieces.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.texts import blocks, flat, map_arrow, mix, per_row, split, stored

WINDOW, ANCHOR = 50, 20
#: Windows in a piece of text; its first and its last window then cover all of it.
PIECE = 50
#: Symbols in a shard, whose places take 20 bits, and in the shards that are merged at once.
SHARD, MERGED = 1 << 18, 1 << 20
#: An anchor in more blocks than this is too common for one task; its windows are dealt one by one,
#: which moves up to 20 times the text around it.
COMMON = 4096
BLOCK = 8 << 20
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3)]


def words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number."""
    return np.ndarray(max(len(data) - 7, 0), np.uint64, np.ascontiguousarray(data), strides=(1,))


def window_hash(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hash of the windows that start at some places."""
    h = np.zeros(len(at), np.uint64)
    for k, step in enumerate((0, 8, 16, 24, 32, 40, WINDOW - 8)):
        h = mix(h + words[at + step] * _ODD[k])
    return h


def piece_hash(words: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Hash of all bytes of some pieces, from their first and last windows."""
    return mix(window_hash(words, start) * _ODD[4] + window_hash(words, start + size - 1) + size.astype(np.uint64))


def anchor_runs(data: np.ndarray, off: np.ndarray, at_once: int = 1 << 20) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with the same anchor: first window, number of windows, anchor.

    Hashes take many times a text's memory, so about ``at_once`` bytes have them at a time.
    """
    found, row = [], 0
    while row < len(off) - 1:
        to = max(row + 1, int(np.searchsorted(off, off[row] + at_once, "right")) - 1)
        start, size, anchor = text_runs(data[off[row]:off[to]], off[row:to + 1] - off[row])
        found.append((start + off[row], size, anchor))
        row = to
    return tuple(np.concatenate(c) for c in zip(*found, strict=True)) if found else text_runs(data, off)


def text_runs(data: np.ndarray, off: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs of a few texts."""
    none = np.zeros(0, np.int64)
    if len(data) < WINDOW:
        return none, none, np.zeros(0, np.uint64)
    w = words_at(data)
    last = len(data) - ANCHOR + 1
    h = w[:last] * _ODD[0] + w[8:last + 8] * _ODD[1] + w[ANCHOR - 8:last + ANCHOR - 8] * _ODD[2]
    h = (h ^ (h >> np.uint64(32))) * _ODD[3]
    span, size = WINDOW - ANCHOR + 1, 1
    while size * 2 <= span:
        h, size = np.minimum(h[:-size], h[size:]), size * 2
    if span > size:
        h = np.minimum(h[:size - span], h[span - size:])
    change = np.concatenate([[True], h[1:] != h[:-1]])
    # No window reaches into the next text.
    n_windows = np.maximum(np.diff(off) - WINDOW + 1, 0)
    long = n_windows > 0
    first, end = off[:-1][long], (off[:-1] + n_windows)[long]
    change[first] = True
    change[end[end < len(change)]] = True
    start = np.flatnonzero(change)
    text = np.searchsorted(first, start, "right") - 1
    start = start[(text >= 0) & (start < end[text])] if len(first) else none
    size = np.minimum(np.concatenate([start[1:], [len(h)]]), end[np.searchsorted(first, start, "right") - 1]) - start if len(start) else none
    parts = -(-size // PIECE)
    within = np.arange(int(parts.sum())) - np.repeat(np.cumsum(parts) - parts, parts)
    start, left = np.repeat(start, parts) + within * PIECE, np.repeat(size, parts) - within * PIECE
    return start, np.minimum(left, PIECE), h[start]


def joined(batches: list[pa.RecordBatch], name: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """A binary column's arrays one after the other, and the row of each value."""
    parts = [np.frombuffer(x, kind) for b in batches for x in b[name].to_pylist()]
    return np.concatenate(parts or [np.zeros(0, kind)]), np.repeat(np.arange(len(parts)), [len(p) for p in parts])


def squeeze(data: bytes) -> bytes:
    return pa.Codec("zstd", compression_level=6).compress(data, asbytes=True)


def batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], names=list(columns))


def pack(docs: DataFrame) -> DataFrame:
    """Blocks of several rows: the texts' ids (_id), offsets and compressed bytes, and all other columns."""
    others = [c for c in docs.columns if c not in ("_id", "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in blocks(batches, limit=BLOCK):
            data, off = flat(rows["text"])
            ids = rows["_id"].to_numpy(zero_copy_only=False).astype(np.int64)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.select(others).schema) as stream:
                stream.write_batch(rows.select(others))
            yield batch(ids=[ids.tobytes()], off=[off.tobytes()], data=[squeeze(data.tobytes())], others=[sink.getvalue().to_pybytes()])

    packed = map_arrow(docs, run, "ids binary, off binary, data binary, others binary")
    return stored(packed.select(F.monotonically_increasing_id().alias("block"), "*"))


def unpack(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    off = np.frombuffer(row["off"], np.int64)
    data = pa.decompress(row["data"], int(off[-1]), "zstd", asbytes=True) if off[-1] else b""
    return np.frombuffer(row["ids"], np.int64), off, np.frombuffer(data, np.uint8)


def shared_anchors(packed: DataFrame, parts: int, common: int) -> DataFrame:
    """For each block, which of its anchors other blocks have too: (block, part, tags, often)."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in b.to_pylist():
                _, off, data = unpack(row)
                x = np.unique(mix(anchor_runs(data, off)[2]))
                if len(x):
                    used, (tags,) = split((x & np.uint64(0xFFFFFFFF)) % np.uint64(parts), parts, (x >> np.uint64(32)).astype(np.uint32))
                    yield batch(block=np.full(len(used), row["block"]), part=used.astype(np.int32), tags=tags)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [b for b in batches if b.num_rows]
        if not got:
            return
        tags, row = joined(got, "tags", np.uint32)
        part = np.array([p for b in got for p in b["part"].to_pylist()], np.uint64)
        keys = part[row] << np.uint64(32) | tags
        ranked = np.sort(keys)
        at = np.searchsorted(ranked, keys)
        n = np.searchsorted(ranked, keys, "right") - at
        block = [x for b in got for x in b["block"].to_pylist()]
        for r in range(len(block)):
            here = slice(*np.searchsorted(row, [r, r + 1]))
            yield batch(block=[block[r]], part=pa.array([int(part[r])], pa.int32()), tags=[tags[here][n[here] > 1].tobytes()], often=[tags[here][n[here] > common].tobytes()])

    dealt = map_arrow(packed, deal, "block long, part int, tags binary").repartition(parts, "part")
    return map_arrow(dealt, meet, "block long, part int, tags binary, often binary")


def anchor_keys(lists: list[dict], name: str) -> np.ndarray:
    """Anchors of a block as sorted numbers, from (part, tags) lists."""
    keys = [np.frombuffer(x[name], np.uint32) | np.uint64(x["part"]) << np.uint64(32) for x in lists]
    return np.sort(np.concatenate(keys or [np.zeros(0, np.uint64)]))


def is_in(keys: np.ndarray, ranked: np.ndarray) -> np.ndarray:
    if not len(ranked):
        return np.zeros(len(keys), bool)
    return ranked[np.minimum(np.searchsorted(ranked, keys), len(ranked) - 1)] == keys


def deal_pieces(packed: DataFrame, shared: DataFrame, parts: int) -> DataFrame:
    """The pieces of text around shared anchors, dealt by anchor, and what a block alone shows to be repeated."""
    lists = shared.groupBy("block").agg(F.collect_list(F.struct("part", "tags", "often")).alias("lists"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                row = b.slice(i, 1).to_pylist()[0]
                ids, off, data = unpack(row)
                start, size, anchor = anchor_runs(data, off)
                if not len(start):
                    continue
                doc = ids[np.searchsorted(off, start, "right") - 1]
                x = mix(anchor)
                key = (x & np.uint64(0xFFFFFFFF)) % np.uint64(parts) << np.uint64(32) | x >> np.uint64(32)
                # Anchors of two documents here, whatever other blocks have.
                order = np.lexsort((doc, anchor))
                same = (anchor[order][1:] == anchor[order][:-1]) & (doc[order][1:] != doc[order][:-1])
                chosen = is_in(key, anchor_keys(row["lists"] or [], "tags")) | is_in(anchor, anchor[order][1:][same])
                often = is_in(key, anchor_keys(row["lists"] or [], "often"))[chosen]
                start, size, anchor, doc = start[chosen], size[chosen], anchor[chosen], doc[chosen]
                words = words_at(data)
                if often.any():
                    n = size[often]
                    each = np.repeat(start[often], n) + np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
                    start, size, doc = (np.concatenate(p) for p in ((start[~often], each), (size[~often], np.ones(len(each), np.int64)), (doc[~often], np.repeat(doc[often], n))))
                    anchor = np.concatenate([anchor[~often], window_hash(words, each)])
                if not len(start):
                    continue
                text = piece_hash(words, start, size)
                order = np.lexsort((doc, text))
                first = np.concatenate([[True], text[order][1:] != text[order][:-1]])
                least = np.empty(len(doc), np.int64)
                least[order] = doc[order][first][np.cumsum(first) - 1]
                # A later document's copy of a piece is repeated, whatever other blocks have.
                late = doc > least
                yield batch(part=pa.array([int(row["block"] % parts)], pa.int32()), block=[row["block"]], start=[start[late].tobytes()], size=[size[late].astype(np.uint8).tobytes()],
                            doc=[b""], anchor=[b""], text=[b""])
                start, size, doc, anchor = (c[~late] for c in (start, size, doc, anchor))
                x = mix(anchor)
                part = x % np.uint64(parts)
                used, columns = split(part, parts, start, size.astype(np.uint8), doc, (x >> np.uint64(32)).astype(np.uint32))
                order = np.argsort(part, kind="stable")
                length = (size + WINDOW - 1)[order]
                place = np.repeat(start[order], length) + np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
                cuts = np.concatenate([[0], np.cumsum(length)])[np.searchsorted(part[order], np.arange(parts + 1))]
                bodies = data[place]
                yield batch(part=used.astype(np.int32), block=np.full(len(used), row["block"]), **dict(zip(("start", "size", "doc", "anchor"), columns, strict=True)),
                            text=[squeeze(bodies[cuts[p]:cuts[p + 1]].tobytes()) for p in used])

    return map_arrow(packed.join(lists, "block", "left"), run, "part int, block long, start binary, size binary, doc binary, anchor binary, text binary").repartition(parts, "part")


def dense(codes: np.ndarray, limit: int) -> tuple[np.ndarray, int]:
    """Ranks of numbers below a limit, and how many different ones there are."""
    used = np.zeros(limit, bool)
    used[codes] = True
    rank = np.cumsum(used, dtype=np.int32) - 1
    return rank[codes], int(rank[-1]) + 1


def sorted_suffixes(symbols: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Suffix array of a shard: strings of symbols from 1 on, each closed by 0; equal suffixes stay in order.

    ``left`` is the number of symbols before a suffix' closing 0.
    """
    n = len(symbols)
    place, depth = np.arange(n, dtype=np.uint64), 4
    ahead = np.concatenate([symbols, np.zeros(depth, symbols.dtype)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for k in range(depth):
        key = key << np.uint64(9) | np.where(left >= k, ahead[k:k + n], 0).astype(np.uint64)
    while True:
        ranked = np.sort(key << np.uint64(20) | place)
        order, key = (ranked & np.uint64(0xFFFFF)).astype(np.int64), ranked >> np.uint64(20)
        if depth > left.max():
            return order
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.concatenate([[0], key[1:] != key[:-1]])).astype(np.uint64)
        further = np.concatenate([rank[depth:], np.zeros(min(depth, n), np.uint64)])[:n]
        key = rank << np.uint64(20) | np.where(left >= depth, further, 0).astype(np.uint64)
        depth *= 2


def merged_windows(text: np.ndarray, length: np.ndarray, shard: int = SHARD, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Merge the transforms of shards of strings down to a window's length.

    Returns the places of all windows in the strings' joined text, equal ones
    together, and where each repeated interval begins.
    """
    n = len(text) + len(length)
    ends = np.cumsum(length + 1) - 1
    symbols = np.zeros(n, np.uint16)
    inside = np.ones(n, bool)
    inside[ends] = False
    symbols[inside] = text.astype(np.uint16) + 1
    string = np.repeat(np.arange(len(length)), length + 1)
    left = ends[string] - np.arange(n)
    before = length[string] - left
    # Symbols of several bytes, as many as keep their number within 16 bits, make fewer rounds.
    letters, size = dense(symbols, 257)
    codes, n_codes = [letters], size
    while len(codes) < 5:
        k = len(codes)
        following = np.where(left >= k, np.concatenate([letters[k:], np.zeros(k, letters.dtype)]), 0)
        wider, count = dense(codes[-1].astype(np.int64) * size + following, n_codes * size)
        if count > 65535:
            break
        codes.append(wider)
        n_codes = count
    width = len(codes)

    cuts, arrays = [0], []
    while cuts[-1] < n:
        at = int(np.searchsorted(ends, cuts[-1] + shard, "right"))
        cuts.append(int(ends[max(at - 1, np.searchsorted(ends, cuts[-1]))]) + 1)
        arrays.append(sorted_suffixes(symbols[cuts[-2]:cuts[-1]], left[cuts[-2]:cuts[-1]]) + cuts[-2])
    suffixes = np.concatenate(arrays)
    of = np.repeat(np.arange(len(arrays)), [len(a) for a in arrays]).astype(np.uint16)

    depth = window % width or width
    code = codes[depth - 1][suffixes].astype(np.uint16)
    order = np.argsort(code, kind="stable")
    interleave = of[order]
    group = np.cumsum(np.concatenate([[0], code[order][1:] != code[order][:-1]]), dtype=np.int32)
    # The transforms: what stands before each suffix of a shard, in the shard's order.
    code = codes[-1]
    transforms = [np.where(before[a] >= width, code[np.maximum(a - width, 0)], -1).astype(np.int32) for a in arrays]
    short = np.flatnonzero(left < width)
    short_of = (np.searchsorted(cuts, short, "right") - 1).astype(np.uint16)
    while depth < window:
        preceding = np.empty(n, np.int32)
        for k, transform in enumerate(transforms):
            preceding[interleave == k] = transform
        real = preceding >= 0
        keys = np.concatenate([code[short], preceding[real]]).astype(np.uint16)
        order = np.argsort(keys, kind="stable")
        interleave = np.concatenate([short_of, interleave[real]])[order]
        group, keys = np.concatenate([np.zeros(len(short), np.int32), group[real]])[order], keys[order]
        group = np.cumsum(np.concatenate([[0], (keys[1:] != keys[:-1]) | (group[1:] != group[:-1])]), dtype=np.int32)
        depth += width
    place = np.empty(n, np.int64)
    for k, array in enumerate(arrays):
        place[interleave == k] = array
    whole = left[place] >= window
    place, group = place[whole], group[whole]
    return place - string[place], np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])) if len(group) else group


def repeated_windows(text: np.ndarray, size: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether each window of some pieces also starts in a piece with a smaller owner.

    Windows are numbered through all pieces.
    """
    length = size + WINDOW - 1
    place, first = merged_windows(text, length)
    piece = np.repeat(np.arange(len(size)), length)[place]
    least = np.repeat(np.minimum.reduceat(owner[piece], first), np.diff(np.concatenate([first, [len(place)]])))
    out = np.zeros(int(size.sum()), bool)
    # Each piece has more places than windows.
    out[place - piece * (WINDOW - 1)] = least < owner[piece]
    return out


def find_repeats(dealt: DataFrame) -> DataFrame:
    """Runs of repeated windows by block, as arrays: (block, start, size)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [b for b in batches if b.num_rows]
        if not got:
            return
        block = np.array([x for b in got for x in b["block"].to_pylist()])
        start, row = joined(got, "start", np.int64)
        size = joined(got, "size", np.uint8)[0].astype(np.int64)
        known = np.repeat(np.array([x == b"" for b in got for x in b["doc"].to_pylist()]), np.bincount(row, minlength=len(block)))
        marks = [(block[row[known]], start[known], size[known])]
        block, start, size = block[row[~known]], start[~known], size[~known]
        doc, anchor = (joined(got, c, t)[0] for c, t in (("doc", np.int64), ("anchor", np.uint32)))
        if len(start):
            n_bytes = np.bincount(row[~known], size + WINDOW - 1, int(row[-1]) + 1).astype(np.int64).tolist()
            packed = (x for b in got for x in b["text"].to_pylist())
            text = np.frombuffer(b"".join(pa.decompress(x, n, "zstd", asbytes=True) for x, n in zip(packed, n_bytes, strict=False) if x), np.uint8)
            begin = np.cumsum(size + WINDOW - 1) - (size + WINDOW - 1)
            piece = piece_hash(words_at(text), begin, size)
            order = np.lexsort((doc, piece, anchor))
            new = np.concatenate([[True], piece[order][1:] != piece[order][:-1]])
            first, which = order[new], np.cumsum(new) - 1
            later = doc[order] > doc[first][which]
            marks.append((block[order][later], start[order][later], size[order][later]))
            # One copy of each piece goes on, if another piece has the same anchor: else nothing can share its windows.
            near = anchor[first][1:] == anchor[first][:-1]
            near = np.concatenate([near, [False]]) | np.concatenate([[False], near])
            copies = np.flatnonzero(~later & near[which])
            chosen = first[near]
            number = np.cumsum(near) - 1
            total = np.cumsum(size[chosen] + WINDOW - 1)
            turn = np.concatenate([[False], anchor[chosen][1:] != anchor[chosen][:-1]])
            at = 0
            while at < len(chosen):
                # As many anchors at a time as fit the bound; one at least.
                to = int(np.searchsorted(total, (total[at - 1] if at else 0) + MERGED, "right"))
                steps = np.flatnonzero(turn[at + 1:max(to, at) + 1]) + at + 1
                to = len(chosen) if to >= len(chosen) else int(steps[-1]) if len(steps) else int((np.flatnonzero(turn[at + 1:]) + at + 1)[0]) if turn[at + 1:].any() else len(chosen)
                own = chosen[at:to]
                length = size[own] + WINDOW - 1
                body = text[np.repeat(begin[own], length) + np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)]
                flags = repeated_windows(body, size[own], doc[own])
                edges = np.concatenate([[0], np.cumsum(size[own])])
                lead, end = flags.copy(), flags.copy()
                lead[1:] &= ~flags[:-1]
                end[:-1] &= ~flags[1:]
                lead[edges[:-1]] |= flags[edges[:-1]]
                end[edges[1:] - 1] |= flags[edges[1:] - 1]
                a, z = np.flatnonzero(lead), np.flatnonzero(end) + 1
                of = np.searchsorted(edges, a, "right") - 1
                # All places where the first owner has the piece get its runs.
                mine = copies[(number[which[copies]] >= at) & (number[which[copies]] < to)]
                slot = number[which[mine]] - at
                n_runs = np.bincount(of, minlength=to - at)
                run_start = np.cumsum(n_runs) - n_runs
                n = n_runs[slot]
                pick = np.repeat(run_start[slot], n) + np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
                target = np.repeat(order[mine], n)
                marks.append((block[target], start[target] + a[pick] - edges[of[pick]], z[pick] - a[pick]))
                at = to
        block, start, size = (np.concatenate(c) for c in zip(*marks, strict=True))
        order = np.argsort(block, kind="stable")
        blocks_here, edges = np.unique(block[order], return_index=True)
        cut = lambda c: [x.tobytes() for x in np.split(c[order], edges[1:])]
        if len(block):
            yield batch(block=blocks_here, start=cut(start.astype(np.int64)), size=cut(size.astype(np.uint8)))

    return map_arrow(dealt, run, "block long, start binary, size binary")


def remove_repeats(docs: DataFrame, common: int = COMMON, keep_text: bool = True) -> DataFrame:
    """Remove every byte that lies in a 50-byte string which also starts in a document with a smaller doc_id.

    Texts are judged as they came in, as UTF-8 bytes; strings don't cross documents, and
    a document's own repetitions stay. Returns the columns of ``docs``, the text without what
    was removed and without characters that lost a part of theirs, and n_bytes, n_removed,
    n_spans (removed runs) and kept_sha256 (of the bytes left); input columns of these names are
    replaced. A null text is an empty one and comes back empty. Rows that repeat a doc_id don't
    repeat each other. Rows without doc_id come before all others.
    """
    new = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    docs = docs.drop(*new)
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    packed = pack(docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))))
    lean = packed.drop("others")
    found = find_repeats(deal_pieces(lean, shared_anchors(lean, parts, common), parts))
    runs = found.groupBy("block").agg(F.collect_list(F.struct("start", "size")).alias("runs"))
    schema = T.StructType([f for f in docs.schema.fields if keep_text or f.name != "text"]
                          + [T.StructField(c, T.LongType()) for c in new[:3]] + [T.StructField(new[3], T.StringType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                row = b.slice(i, 1).to_pylist()[0]
                _, off, data = unpack(row)
                change = np.zeros(len(data) + 1, np.int32)
                for r in row["runs"] or []:
                    start, size = np.frombuffer(r["start"], np.int64), np.frombuffer(r["size"], np.uint8)
                    np.add.at(change, start, 1)
                    np.subtract.at(change, start + size + WINDOW - 1, 1)
                gone = np.cumsum(change[:-1]) > 0
                lead = gone & ~np.concatenate([[False], gone[:-1]])
                first = off[:-1][np.diff(off) > 0]
                lead[first] = gone[first]
                left = [data[a:z][~gone[a:z]].tobytes() for a, z in zip(off[:-1], off[1:], strict=True)]
                made = {"n_bytes": np.diff(off), "n_removed": per_row(gone, off), "n_spans": per_row(lead, off), "kept_sha256": [hashlib.sha256(x).hexdigest() for x in left]}
                if keep_text:
                    made["text"] = [x.decode(errors="ignore") for x in left]
                others = pa.ipc.open_stream(row["others"]).read_next_batch()
                yield pa.RecordBatch.from_arrays([pa.array(made[c]) if c in made else others[c] for c in schema.names], names=schema.names)

    return map_arrow(packed.join(runs, "block", "left"), cut, schema)
