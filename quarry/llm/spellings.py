"""Group spelling variants: words that differ by one inserted, deleted or replaced letter.

A word with one error has at least one half without errors. So every word is
dealt to shards by its first and by its last half, and a shard finds the words
near each of its words with an index of suffix ranks: it matches the exact half
letter by letter, then goes on across the other half and lets one letter
differ. Words that share a first half are indexed backwards, which makes both
searches the same one.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import blocks, map_arrow, stored

WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: Words that one shard indexes, and words that it looks up at a time.
SHARD_WORDS, LOOKUPS = 40_000, 8_000
#: Different words that a task counts before it hands the counts on.
HELD_WORDS = 300_000


def count_words(docs: DataFrame, text: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """How often each word stands in the texts: ``word`` and ``n``, without short and rare words.

    A word is a run of Latin letters; A-Z are read as a-z, accented capitals stay.
    """
    def run(batches):
        counts: Counter[str] = Counter()
        for block in blocks(batches, text):
            for body in block[text].to_pylist():
                if body:
                    counts.update(WORD.findall(body.encode().lower().decode()))
            if len(counts) > HELD_WORDS:
                yield handed_on(counts)
                counts = Counter()
        yield handed_on(counts)

    def handed_on(counts):
        kept = [(w, n) for w, n in counts.items() if len(w) >= min_length]
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], names=["word", "n"])

    counted = map_arrow(docs.select(text), run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


class SuffixRanks:
    """An index of sorted, different words that finds them letter by letter from their ends.

    All suffixes of all words are ranked; those that begin with a given string
    have neighbouring ranks. ``step`` turns such an interval of ranks into the
    interval of the string with one more letter before it.
    """

    def __init__(self, words: list[str]):
        codes = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32)
        self.alphabet, codes = np.unique(codes, return_inverse=True)
        n, ends = len(codes), codes == 0
        # The end of a word ranks by the word, so that equal suffixes follow the order of their words.
        rank = np.where(ends, np.cumsum(ends) - 1, len(words) + codes)
        at, width = np.arange(n), 1
        while True:
            key = rank * np.int64(n + len(words) + len(self.alphabet)) + rank[np.minimum(at + width, n - 1)]
            order = np.argsort(key, kind="stable")
            new = np.empty(n, np.int64)
            new[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            rank, width = new, 2 * width
            if rank[order[-1]] == n - 1:
                break
        self.before = codes[order - 1]
        by_letter = np.argsort(self.before, kind="stable")
        self.n, self.n_words = n, len(words)
        self.keys = self.before[by_letter] * np.int64(n) + by_letter

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The words' letters as this index numbers them (-1: in none of its words), and where each word ends."""
        raw = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        spot = np.minimum(np.searchsorted(self.alphabet, raw), len(self.alphabet) - 1)
        return np.where(self.alphabet[spot] == raw, spot, -1), np.cumsum([len(w) for w in words])

    def step(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        base = letter * np.int64(self.n)
        return np.searchsorted(self.keys, base + low), np.searchsorted(self.keys, base + high)

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The different letters that stand before each interval's suffixes: interval numbers and letters."""
        size, width = len(self.alphabet), high - low
        wide = np.flatnonzero(width > size)
        narrow = np.flatnonzero(width <= size)
        owner = np.repeat(narrow, width[narrow])
        first = np.cumsum(width[narrow]) - width[narrow]
        rows = np.arange(len(owner)) - np.repeat(first, width[narrow]) + low[owner]
        found = np.unique(owner * np.int64(size) + self.before[rows])
        found = np.concatenate([found[found % size > 0], np.add.outer(wide * np.int64(size), np.arange(1, size)).ravel()])
        return found // size, found % size

    def one_error_before(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a given word and an indexed one that differ by one letter before the last ``exact`` ones."""
        codes, end = self.encode(words)
        left = np.array([len(w) for w in words], np.int64)
        start = end - left
        who = np.arange(len(words))
        low, high = np.zeros(len(words), np.int64), np.full(len(words), self.n_words, np.int64)

        def advance(state, letter, used):
            who, left, low, high = state
            low, high = self.step(letter, low, high)
            on = low < high
            return who[on], (left - used)[on], low[on], high[on]

        def next_letter(state):
            return codes[start[state[0]] + state[1] - 1]

        # The exact half, then the other one: ``same`` has no error so far, ``off`` has one.
        same, parts = (who, left, low, high), []
        free = left - exact
        while len(same[0]):
            going = same[1] > free[same[0]]
            parts.append(tuple(x[~going] for x in same))
            same = tuple(x[going] for x in same)
            same = advance(same, next_letter(same), 1)
        same = tuple(np.concatenate(x) for x in zip(*parts)) if parts else same
        off = tuple(x[:0] for x in same)
        found = []
        while len(same[0]) or len(off[0]):
            done = off[1] == 0
            if done.any():
                w, _, lo, hi = (x[done] for x in off)
                lo, hi = self.step(np.zeros(len(w), np.int64), lo, hi)
                found.append(np.unique(w[lo < hi] * np.int64(self.n_words) + lo[lo < hi]))
                off = tuple(x[~done] for x in off)
            off = advance(off, next_letter(off), 1)
            open_ = same[1] > 0
            inner = tuple(x[open_] for x in same)
            wanted = np.full(len(open_), -2, np.int64)
            wanted[open_] = next_letter(inner)
            owner, letter = self.letters_before(same[2], same[3])
            owner, letter = owner[letter != wanted[owner]], letter[letter != wanted[owner]]
            other = tuple(x[owner] for x in same)
            inserted = advance(other, letter, 0)
            replaced = tuple(x[inserted[1] > 0] for x in inserted)
            replaced = replaced[0], replaced[1] - 1, *replaced[2:]
            # Of a run of one letter, only the first can be missing: the others lead to the same word.
            at = start[inner[0]] + inner[1] - 1
            first = (inner[1] == 1) | (codes[at - 1] != codes[at])
            missing = tuple(x[first] for x in inner)
            missing = missing[0], missing[1] - 1, *missing[2:]
            off = tuple(np.concatenate(x) for x in zip(off, inserted, replaced, missing))
            same = advance(inner, next_letter(inner), 1)
        pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
        return pairs // self.n_words, pairs % self.n_words


def near_in_shard(shard: pa.Table) -> pa.Table:
    """For each word that the shard looks up: how many near words it holds, and the most frequent one.

    ``backwards`` tells whether the words share first halves. A near word that
    shares both halves is counted there only.
    """
    backwards = shard["backwards"][0].as_py()
    turn = (lambda w: w[::-1]) if backwards else (lambda w: w)
    held = shard.filter(shard["held"])
    counts = dict(zip(map(turn, held["word"].to_pylist()), held["n"].to_pylist()))
    asked = sorted({turn(w) for w in shard.filter(shard["asks"])["word"].to_pylist()}, key=len)
    out: dict[str, list] = {"word": [], "n_near": [], "form_n": [], "form": []}
    if counts:
        words = sorted(counts)
        index = SuffixRanks(words)
        for at in range(0, len(asked), LOOKUPS):
            some = asked[at:at + LOOKUPS]
            exact = np.array([len(w) // 2 if backwards else (len(w) + 1) // 2 for w in some])
            near: dict[str, list[str]] = {}
            for a, b in zip(*(x.tolist() for x in index.one_error_before(some, exact))):
                word, other = some[a], words[b]
                if backwards or not other.startswith(word[:len(word) // 2]):
                    near.setdefault(word, []).append(other)
            for word, others in near.items():
                best = min(others, key=lambda w: (-counts[w], turn(w)))
                for name, value in zip(out, (turn(word), len(others), counts[best], turn(best))):
                    out[name].append(value)
    return pa.table(out, pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form_n", pa.int64()), ("form", pa.string())]))


def near_words(vocabulary: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """For each word with near ones in the vocabulary: their number, and the most frequent one with its count.

    Ties go to the first word in code-point order. ``vocabulary`` has each
    ``word`` once, with its count ``n``, and is read more than once.
    """
    size = F.char_length("word")
    # A near word can be one letter shorter or longer, which moves the middle.
    sizes = F.array(size - 1, size, size + 1)
    first = F.transform(F.array_distinct(F.transform(sizes, lambda k: F.shiftright(k, 1))),
                        lambda k: F.struct(F.lit(True).alias("backwards"), F.left("word", k).alias("half"), (k == F.shiftright(size, 1)).alias("asks")))
    last = F.transform(F.array_distinct(F.transform(sizes, lambda k: F.shiftright(k + 1, 1))),
                       lambda k: F.struct(F.lit(False).alias("backwards"), F.right("word", k).alias("half"), (k == F.shiftright(size + 1, 1)).alias("asks")))
    n_shards = max(1, -(-4 * vocabulary.count() // shard_words))
    dealt = vocabulary.select("word", "n", F.inline(F.concat(first, last))).withColumn("shard", F.pmod(F.xxhash64("half"), F.lit(n_shards))).drop("half")
    # A half that very many words share fills several shards; its words are looked up in each. One row a shard.
    parts = dealt.groupBy("backwards", "shard").agg(F.ceil(F.count("*") / F.lit(2 * shard_words)).cast("int").alias("parts"))
    dealt = dealt.join(F.broadcast(parts), ["backwards", "shard"])
    own = F.pmod(F.xxhash64("word"), F.col("parts"))
    dealt = dealt.withColumn("part", F.explode(F.when(F.col("asks"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(own.cast("int")))))
    dealt = dealt.withColumn("held", F.col("part") == own).drop("parts")
    keys = ["backwards", "shard", "part"]
    found = dealt.repartition(2 * n_shards, *keys).groupBy(*keys).applyInArrow(near_in_shard, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.rank")).alias("form_n"), "best.form")


def follow_forms(words: DataFrame) -> DataFrame:
    """Add ``root``: from each word along ``form`` to the last one; the word itself where it has none.

    A form is at least twice as frequent as its word, so paths are short. Each
    round follows two steps of the round before.
    """
    steps = stored(words.filter(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    most = words.agg(F.max("n")).first()[0] or 1
    for _ in range(most.bit_length().bit_length()):
        on = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return words.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))


def group_spellings(docs: DataFrame, text: str = "text", min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """The words of all texts with their usual spellings.

    Returns ``word``, its count ``n``, ``n_near`` (words one letter away),
    ``form`` with its count ``form_n``: the most frequent near word, if it is
    ``ratio`` times as frequent, else null; and ``root``, where the forms lead
    to. Null and empty texts have no words, repeated rows count each time,
    other columns don't matter, and an empty table gives an empty one.
    """
    vocabulary = stored(count_words(docs, text, min_length, min_count))
    known = vocabulary.join(near_words(vocabulary), "word", "left")
    usual = F.col("form_n") >= ratio * F.col("n")
    words = stored(known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                F.when(usual, F.col("form")).alias("form"), F.when(usual, F.col("form_n")).alias("form_n")))
    return follow_forms(words).select("word", "form", "root", "n", "n_near", "form_n")
