"""Find and remove passages of benchmark items in training texts.

The items' words form a generalised suffix automaton. Training texts stream
through it, and its state tells at each word how many of the last words stand
together in an item. Where that reaches the length of a window, the words are hit.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.texts import add_columns, map_arrow

#: Words are runs of digits, letters and all characters beyond ASCII; A-Z reads as a-z.
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def normal_words(text: str | None) -> list[bytes]:
    """The normalised words of a text."""
    return (text or "").encode().translate(_NORMAL).split()


class ItemAutomaton:
    """Suffix automaton of the items' word sequences; no substring crosses items."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.window, self.next, self.link, self.size = window, [{}], [-1], [0]
        ends: list[set[int]] = [set()]
        self.ids = [item_id for item_id, _ in items]
        short: dict[int, int] = {}
        for number, (_, words) in enumerate(items):
            last = 0
            for word in words:
                last = self._extend(last, word)
                while len(ends) < len(self.next):
                    ends.append(set())
                ends[last].add(number)
            if 0 < len(words) < window:
                short[last] = len(words)
        order = sorted(range(1, len(self.size)), key=self.size.__getitem__)
        for state in reversed(order):
            if self.size[self.link[state]] >= window:
                ends[self.link[state]] |= ends[state]
        # For each state, the short items that end here: (words, state) along its suffix links.
        self.short: list[tuple[tuple[int, int], ...]] = [()] * len(self.size)
        for state in order:
            own = ((short[state], state),) if state in short else ()
            self.short[state] = own + self.short[self.link[state]]
        self.ends = ends
        self.exact = {s: {i for i in ends[s] if len(items[i][1]) == n} for s, n in short.items()}

    def _extend(self, last: int, word: bytes) -> int:
        """Append a word after the state of the item's words so far."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.size[known] == self.size[last] + 1 else self._split(last, word, known)
        new = self._add({}, self.size[last] + 1, 0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            known = self.next[at][word]
            self.link[new] = known if self.size[known] == self.size[at] + 1 else self._split(at, word, known)
        return new

    def _split(self, at: int, word: bytes, known: int) -> int:
        """Give the shorter strings of a state a state of their own."""
        part = self._add(dict(self.next[known]), self.size[at] + 1, self.link[known])
        self.link[known] = part
        while at >= 0 and self.next[at].get(word) == known:
            self.next[at][word] = part
            at = self.link[at]
        return part

    def _add(self, following: dict, size: int, link: int) -> int:
        self.next.append(following)
        self.size.append(size)
        self.link.append(link)
        return len(self.next) - 1

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges covered by occurring windows, merged and in order, and the ids of their items."""
        following, link, size, short, window = self.next, self.link, self.size, self.short, self.window
        state = matched = 0
        ranges: list[tuple[int, int]] = []
        seen: set[int] = set()
        shorts: set[int] = set()
        for place, word in enumerate(words):
            to = following[state].get(word)
            while to is None and state:
                state = link[state]
                matched = size[state]
                to = following[state].get(word)
            if to is None:
                continue
            state, matched = to, matched + 1
            covered = 0
            if matched >= window:
                covered, at = window, state
                while size[link[at]] >= window:
                    at = link[at]
                seen.add(at)
            if short[state]:
                for n, at in short[state]:
                    if n <= matched:
                        covered = max(covered, n)
                        shorts.add(at)
            if covered:
                start = place + 1 - covered
                while ranges and ranges[-1][1] >= start:
                    start = min(start, ranges.pop()[0])
                ranges.append((start, place + 1))
        found = {i for s in seen for i in self.ends[s]} | {i for s in shorts for i in self.exact[s]}
        return ranges, {self.ids[i] for i in found if self.ids[i] is not None}


def mark_items(docs: DataFrame, items: DataFrame, window: int = 10, block_words: int = 1_000_000, keep_text: bool = True) -> DataFrame:
    """Mark the words of each text that stand in a window of an item (item_id, text).

    A window is ``window`` consecutive words of an item; an item with fewer words
    is one window, one without words is none. Adds n_words, hit_words (array of
    merged word ranges) and hit_items (sorted ids as text, without null); input
    columns of these names are replaced. Repeated items count once; a null text
    has no words.

    An automaton holds about ``block_words`` words. More items go into several,
    one after the other, so that none outgrows the workers.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(total / (5 * block_words)))
    ranges = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    fields = [T.StructField("n_words", T.LongType()), T.StructField("hit_words", ranges), T.StructField("hit_items", T.ArrayType(T.StringType()))]
    marked = docs.drop("n_words", "hit_words", "hit_items")
    for b in range(n_blocks):
        block = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == b).orderBy("item_id", "text").collect()
        automaton = ItemAutomaton([(r.item_id, normal_words(r.text)) for r in block], window)
        shared = docs.sparkSession.sparkContext.broadcast(automaton)

        def mark(texts, shared=shared):
            rows = [(words := normal_words(t), *shared.value.hits(words)) for t in texts.to_pylist()]
            return [[len(words) for words, _, _ in rows], [[{"start": a, "end": z} for a, z in hit] for _, hit, _ in rows], [sorted(ids) for _, _, ids in rows]]

        earlier = b > 0
        if earlier:
            marked = marked.withColumnsRenamed({"hit_words": "_hit_words", "hit_items": "_hit_items"})
        marked = add_columns(marked, mark, fields, keep_text=keep_text or b < n_blocks - 1)
        if earlier:
            marked = marked.withColumns({"hit_words": F.concat("_hit_words", "hit_words"), "hit_items": F.array_sort(F.array_union("_hit_items", "hit_items"))}).drop("_hit_words", "_hit_items")
    return marked


def count_hit(ranges: Column) -> Column:
    """Number of words in word ranges, which may overlap."""
    zero = F.lit(0).cast("long")

    def add(so_far: Column, r: Column) -> Column:
        more = F.greatest(zero, r["end"] - F.greatest(so_far["reached"], r["start"]))
        return F.struct((so_far["n"] + more).alias("n"), F.greatest(so_far["reached"], r["end"]).alias("reached"))

    return F.aggregate(F.array_sort(ranges), F.struct(zero.alias("n"), zero.alias("reached")), add)["n"]


def remove_items(docs: DataFrame, items: DataFrame, window: int = 10, max_share: float = 0.5) -> DataFrame:
    """Cut hit words out of the texts, and drop documents with more than ``max_share`` of their words hit.

    Returns the columns of ``docs``; texts without hits stay as they are.
    """
    plain = docs.withColumnsRenamed({c: f"_in_{c}" for c in ("n_words", "hit_words", "hit_items")})
    marked = mark_items(plain, items, window)
    n_hit = count_hit(F.col("hit_words"))
    kept = marked.filter((F.col("n_words") == 0) | (n_hit <= max_share * F.col("n_words")))

    names = plain.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for row, hit in enumerate(batch["hit_words"].to_pylist()):
                if hit:
                    raw = texts[row].encode()
                    places = np.array([m.span() for m in WORD.finditer(raw)])
                    keep = np.ones(len(raw), bool)
                    for r in hit:
                        keep[places[r["start"], 0]:places[r["end"] - 1, 1]] = False
                    texts[row] = np.frombuffer(raw, np.uint8)[keep].tobytes().decode()
            yield pa.RecordBatch.from_arrays([pa.array(texts, batch[n].type) if n == "text" else batch[n] for n in names], names=names)

    return map_arrow(kept, cut, plain.schema).toDF(*docs.columns)
