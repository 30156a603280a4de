"""Chunking, nearest-neighbour search, prompts and model calls."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from quarry.operators import retrieval as rt
from quarry.plans import retrieval as plan


def reference_chunks(text, size=1000, overlap=200):
    """Plain statement of the packing rule, for comparison."""
    lines = [ln for ln in text.split("\n") if ln]
    chunks, cur, tot = [], [], 0
    for ln in lines:
        sep = 1 if cur else 0
        if cur and tot + sep + len(ln) > size:
            c = "\n".join(cur).strip()
            if c:
                chunks.append(c)
            while cur and (tot > overlap or tot + 1 + len(ln) > size):
                tot -= len(cur[0]) + (1 if len(cur) > 1 else 0)
                cur = cur[1:]
        cur.append(ln)
        tot += len(ln) + (1 if len(cur) > 1 else 0)
    c = "\n".join(cur).strip()
    if c:
        chunks.append(c)
    return chunks


def _chunks(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    out = {}
    for r in rt.chunk_text(df, "id", "text").collect():
        out.setdefault(r["id"], []).append((r["chunk_id"], r["chunk"]))
    return [[c for _, c in sorted(out.get(i, []))] for i in range(len(texts))]


def test_documented_examples(spark):
    twelve = "\n".join(f"{i:02d}" + "X" * 97 for i in range(1, 13))
    long_line = "A" * 1028
    got = _chunks(spark, ["", long_line, twelve, "\n\n  \n"])
    assert got[0] == [] and got[1] == [long_line] and got[3] == []
    lines = twelve.split("\n")
    assert got[2] == ["\n".join(lines[0:10]), "\n".join(lines[8:12])]


def test_chunker_matches_reference_on_random_texts(spark):
    rnd = random.Random(1)
    texts = []
    for _ in range(60):
        lines = []
        for _ in range(rnd.randint(0, 60)):
            kind = rnd.random()
            n = 0 if kind < 0.1 else rnd.randint(1, 1200) if kind < 0.15 else rnd.randint(1, 220)
            lines.append((" " if rnd.random() < 0.1 else "") + "é" * (n // 7) + "w" * (n - n // 7))
        texts.append("\n".join(lines))
    assert _chunks(spark, texts) == [reference_chunks(t) for t in texts]


def test_knn_stays_within_the_entity(spark):
    rnd = np.random.default_rng(0)
    vec_rows, q_rows = [], []
    for e in ("e1", "e2"):
        for c in range(7):
            vec_rows.append((e, c, f"{e}-{c}", [float(x) for x in rnd.normal(size=3)]))
    vec_rows.append(("e1", 7, "short", [0.0, 0.0]))   # wrong length: never a candidate
    vec_rows.append(("e1", 8, "none", None))          # null: never a candidate
    vec_rows.append(("e1", 9, "tie", vec_rows[2][3]))  # ties with chunk 2
    for q in range(6):
        q_rows.append((q, "e1" if q % 2 else "e2", [float(x) for x in rnd.normal(size=3)]))
    q_rows.append((99, "e3", [0.0, 0.0, 0.0]))        # entity without vectors
    vectors = spark.createDataFrame(vec_rows, "entity_id string, chunk_id int, chunk string, embedding array<float>")
    qs = spark.createDataFrame(q_rows, "query_id int, entity_id string, embedding array<float>")
    got = plan.nearest_chunks(qs, vectors, 12).collect()
    assert all(r["query_id"] != 99 for r in got)
    vf = {(e, c): np.array(v, dtype=np.float32).astype(float) for e, c, _, v in vec_rows if v is not None and len(v) == 3}
    for qid, e, qv in q_rows[:-1]:
        q = np.array(qv, dtype=np.float32).astype(float)
        expected = sorted(((float(((q - v) ** 2).sum()), c) for (ee, c), v in vf.items() if ee == e))
        mine = sorted(((r["distance"], r["chunk_id"]) for r in got if r["query_id"] == qid), key=lambda t: t[1])
        ranked = sorted([r for r in got if r["query_id"] == qid], key=lambda r: r["rank"])
        assert [r["chunk_id"] for r in ranked] == [c for _, c in expected]
        assert len(mine) == len(expected) <= 8


def test_knn_over_many_blocks_of_one_entity(spark):
    vectors = spark.range(1000).selectExpr("'hot' AS e", "id * 3 AS c", "array(cast(id AS float)) AS embedding")
    qs = spark.createDataFrame([(q, "hot", [q * 99.2]) for q in range(10)], "q int, e string, embedding array<float>")
    got = rt.knn_l2(qs, vectors, 2, "e", "q", "c", block=64).collect()
    nearest = {(q, rank + 1): 3 * c for q in range(10) for rank, c in enumerate(sorted(range(1000), key=lambda c: (abs(c - q * 99.2), c))[:2])}
    assert {(r["q"], r["rank"]): r["c"] for r in got} == nearest and len(got) == 20


def test_prompt_text_is_exact(spark):
    df = spark.createDataFrame([("CTX LINE", " What dose? ")], "c string, q string")
    got = df.select(rt.build_prompt(F.col("c"), F.col("q"))).first()[0]
    assert got == ("\nYou are a professional medical assistant. Based only on the following context, provide a "
                   "helpful and accurate answer.\n\nContext:\nCTX LINE\n\nUser Query:\n What dose? \n\nAnswer:")


def test_model_failures_stay_on_their_row(spark):
    def model(prompt):
        if "bad" in prompt:
            raise ValueError("refused")
        return "  fine answer \n"

    df = spark.createDataFrame([(1, "good"), (2, "bad"), (3, "also good")], "query_id int, prompt string")
    got = {r["query_id"]: (r["answer"], r["error"]) for r in rt.call_model_isolated(df, "query_id", "prompt", model).collect()}
    assert got[1] == ("fine answer", None) and got[3] == ("fine answer", None)
    assert got[2][0] is None and "refused" in got[2][1]


def test_fill_transcribes_only_missing_entities(spark, tmp_path):
    # Made-up transcripts and audio bytes for the test.
    stored = spark.createDataFrame([("a", "STORED TEXT", None)], "entity_id string, text string, stored_at timestamp_ntz")
    media = spark.createDataFrame([("a", b"x"), ("b", b"yy"), ("c", b"boom")], "entity_id string, content binary")

    def transcriber(content):
        if content == b"boom":
            raise RuntimeError("unreadable audio")
        return f"HEARD {len(content)} BYTES"

    store = plan.AppendOnlyStore(spark, stored, str(tmp_path / "store"))
    got = {r["entity_id"]: r for r in plan.fill_transcripts(spark, store, media, transcriber).collect()}
    assert got["a"]["origin"] == "stored" and got["b"]["text"] == "HEARD 2 BYTES"
    assert got["c"]["text"] is None and "unreadable" in got["c"]["error"]
    assert sorted(r["entity_id"] for r in store.read().collect()) == ["a", "b"]

    def must_not_run(content):
        if content != b"boom":
            raise AssertionError("stored entity transcribed again")
        raise RuntimeError("unreadable audio")

    rows = plan.fill_transcripts(spark, store, media, must_not_run).collect()
    again = {r["entity_id"]: r for r in rows}
    assert len(rows) == 3 and sorted(again) == ["a", "b", "c"]
    assert again["b"]["origin"] == "stored" and again["b"]["text"] == "HEARD 2 BYTES"
    assert again["c"]["error"] is not None


def test_offline_encoder_is_deterministic_and_normalised(spark):
    enc = rt.hashed_bag_of_words(16)
    a, b = enc(["Does the patient have allergies?", ""])
    assert len(a) == 16 and abs(np.linalg.norm(a) - 1) < 1e-6 and not any(b)
    assert enc(["Does the patient have allergies?"])[0] == a


def test_a_second_refresh_embeds_nothing(spark, sf0001, monkeypatch):
    first = sorted(map(repr, plan.chunk_vector_refresh(spark, sf0001).collect()))

    def must_not_run(texts):
        raise AssertionError("embedded again")

    monkeypatch.setattr(plan, "hashed_bag_of_words", lambda size: must_not_run)
    again = plan.chunk_vector_refresh(spark, sf0001).collect()
    assert sorted(map(repr, again)) == first and {r["origin"] for r in again} == {"reused", "built"}
