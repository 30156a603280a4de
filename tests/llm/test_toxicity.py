"""Toxicity scores on made-up texts, against plain matching word by word."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from quarry.llm.toxicity import Lexicon, fold, label_texts, learn_lexicon, score_toxicity

SCHEMA = "doc_id long, text string, score string"


@pytest.fixture(scope="module")
def corpus():
    """Texts of which some insult with words on one made-up stem, ``grolb``, in many forms."""
    rng = random.Random(2)
    plain = [f"{a}{b}" for a in ("lam", "tor", "fen", "mis", "pul") for b in ("a", "en", "ost", "ira", "un", "ek")]
    texts = []
    for i in range(400):
        body = rng.choices(plain, k=rng.choice([12, 40, 300]))
        toxic = i % 5 == 0
        if toxic:
            for at in rng.sample(range(len(body)), max(2, len(body) // 30)):
                body[at] = "Grolb" + rng.choice(["en", "ost", "ira", "!", "un", ""])
        elif i % 7 == 0:
            body[3:5] = ["grolben", "soup"]
        texts.append((i, " ".join(body), int(toxic)))
    return texts


def test_learnt_terms_find_unseen_forms_and_disguises(spark, corpus):
    lexicon = learn_lexicon(spark.createDataFrame(corpus, "doc_id long, text string, toxic int"), min_ratio=3.0)
    assert "grolb" in lexicon.terms and "grolben soup" in lexicon.exceptions
    odd = [None, "", " \n", "gr0lbutik lama", "GRΟLВEK lamen", "a bowl of grolben soup", "xgrolb lama", "grolb " * 50_000, "lama " * 50_000, "grolb", "grolb"]
    df = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(odd)], SCHEMA)
    rows = sorted(score_toxicity(df, lexicon).collect(), key=lambda r: r["doc_id"])
    assert [r["text"] for r in rows] == odd
    assert [r["predicted"] for r in rows] == [0, 0, 0, 1, 1, 0, 0, 1, 0, 1, 1]
    assert all(0 <= r["score"] <= 1 and (r["score"] >= 0.5) == r["predicted"] for r in rows)


def test_measure_matches_plain_matching(corpus):
    terms = {"grolb": (1, 60), "grolben ": (2, 20), "tor": (90, 3), "fen ": (0, 3)}
    lexicon = Lexicon(terms, (320, 80), frozenset({"grolben soup"}))
    for _, text, _ in corpus[:80]:
        words = re.findall("[a-z]+", text.lower())
        total = 0.0
        for i, word in enumerate(words):
            fitting = [t for t in terms if word == t.strip() or t[-1] != " " and word.startswith(t)]
            if fitting and words[i:i + 2] != ["grolben", "soup"]:
                harmless, toxic = terms[max(fitting, key=len)]
                total += max(0.0, math.log((toxic + 0.1) / 81) - math.log((harmless + 0.1) / 321))
        assert lexicon.measure(text) == pytest.approx(math.log1p(100 * total / (len(words) + 20)))


def test_folding_keeps_numbers():
    assert fold("1D10T 2024, $tup1d! 5 gr0ßе") == "idiot 2024, stupid! 5 große"


def test_labels_with_gaps(spark):
    docs = spark.createDataFrame([(1, "a", ""), (2, None, ""), (3, "c", ""), (3, "d", "")], SCHEMA)
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, 0), (3, None), (9, 1)], "doc_id long, toxic int")
    assert {tuple(r) for r in label_texts(docs, labels).collect()} == {("a", 1), (None, 0)}
    none = learn_lexicon(label_texts(docs, labels.filter("false")))
    scores = score_toxicity(docs, none)
    assert scores.filter(F.col("predicted") == 0).count() == 4 and scores.select("score").distinct().count() == 1
    assert score_toxicity(docs.filter("false"), none).count() == 0
