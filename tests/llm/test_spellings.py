"""Spelling variants against plain comparison of all words with all others."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from quarry.llm.spellings import SuffixRanks, group_spellings, near_words


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def grouped_plainly(texts, ratio=2):
    found = Counter()
    for text in texts:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        found.update(w for w in re.findall("[A-Za-zÀ-ÿ]+", lowered) if len(w) >= 5)
    n = {w: k for w, k in found.items() if k >= 3}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: b if b and n[b] >= ratio * n[w] else None for w, b in best.items()}
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return rows


def test_words_with_one_error_are_found_by_their_exact_half():
    rng = random.Random(3)
    for _ in range(60):
        letters = "abcé"[:rng.randint(2, 4)]
        words = sorted({"".join(rng.choices(letters, k=rng.randint(4, 8))) for _ in range(60)})
        exact = np.array([(len(w) + 1) // 2 for w in words])
        got = set(zip(*(x.tolist() for x in SuffixRanks(words).one_error_before(words, exact))))
        assert got == {(i, j) for i, a in enumerate(words) for j, b in enumerate(words)
                       if b.endswith(a[-exact[i]:]) and one_edit(a[:-exact[i]], b[:-exact[i]])}


def test_forms_and_roots_match_plain_comparison(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("aabéÉX", k=rng.randint(4, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(300)], k=60)) for _ in range(60)]
    texts += [None, "", "12, -", texts[0], texts[0], "haus" * 30_000 + " " + "a" * 40_000, *["a" * 4_000 + " " + "a" * 3_999] * 3]
    texts += ["kette kettex kettexy kettexy", "kettex kettexy kettexy"] * 3
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n long, word string")
    rows = [tuple(r) for r in group_spellings(docs).collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == grouped_plainly(texts)
    assert ("kette", "kettex", "kettexy", 3, 1, 6) in rows


@pytest.mark.parametrize("shard_words", [7, 100_000])
def test_a_half_that_many_words_share_fills_several_shards(spark, shard_words):
    words = [f"haupt{a}{b}" for a in "abcdefgh" for b in "abcdefgh"]
    vocabulary = spark.createDataFrame([(w, 3 + i) for i, w in enumerate(words)], "word string, n long")
    near = {r["word"]: (r["n_near"], r["form"]) for r in near_words(vocabulary, shard_words).collect()}
    assert near == {w: (14, max((v for v in words if one_edit(v, w)), key=words.index)) for w in words}


def test_no_texts_have_no_words(spark):
    assert group_spellings(spark.createDataFrame([], "text string")).count() == 0
