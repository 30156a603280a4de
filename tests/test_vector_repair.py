"""Repairs of the vector store on made-up transcripts and vectors."""

from __future__ import annotations

import datetime as dt

from quarry.plans.vector_repair import RepairedVectors, chunk_vector_repair

EARLY, LATE = dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 1)


def test_only_outdated_and_damaged_chunks_are_encoded(spark, tmp_path):
    vectors = spark.createDataFrame([
        ("kept", 0, "a", [1.0, 0.0], EARLY), ("kept", 0, "a", [1.0, 0.0], EARLY),
        ("damaged", 0, "b", [1.0, 0.0], EARLY), ("damaged", 1, "c", None, EARLY), ("damaged", 2, "d", [1.0], EARLY), ("damaged", 3, "e", [1.0, float("nan")], EARLY),
        ("outdated", 0, "old", [0.0, 1.0], EARLY), ("outdated", 1, "old too", None, LATE),
        ("emptied", 0, "gone", [0.0, 1.0], EARLY)],
        "entity_id string, chunk_id int, chunk string, embedding array<float>, built_at timestamp_ntz")
    texts = spark.createDataFrame([("kept", "other", EARLY), ("outdated", "new\ntext", LATE), ("emptied", " \n", LATE), ("unknown", "x", LATE)],
                                  "entity_id string, text string, stored_at timestamp_ntz")
    store = RepairedVectors(spark, vectors, str(tmp_path / "store"))
    assert store.repair(texts, lambda batch: [[0.5, 0.5]] * len(batch), 2) == 3
    found = {(r["entity_id"], r["chunk_id"]): (r["chunk"], r["embedding"], r["origin"]) for r in store.read().collect()}
    new = [0.5, 0.5]
    assert found == {
        ("kept", 0): ("a", [1.0, 0.0], "kept"), ("damaged", 0): ("b", [1.0, 0.0], "kept"),
        ("damaged", 1): ("c", new, "repaired"), ("damaged", 2): ("d", new, "repaired"), ("damaged", 3): ("e", new, "repaired"),
        ("outdated", 0): ("new\ntext", new, "rebuilt")}

    def unused(batch):
        raise AssertionError("encoded again")

    assert store.repair(texts, unused, 2) == 0
    newer = texts.filter("entity_id = 'emptied'").selectExpr("entity_id", "'back' as text", "timestamp_ntz'2999-01-01' as stored_at")
    assert store.repair(newer, lambda batch: [[0.5, 0.5]] * len(batch), 2) == 1
    assert store.read().count() == 7 and store.read().filter("chunk = 'back'").first()["built_at"].year == 2999


def test_a_second_run_finds_the_first_ones_repairs(spark, sf0001):
    first = {(r[0], r[1]): r for r in chunk_vector_repair(spark, sf0001).collect()}
    again = {(r[0], r[1]): r for r in chunk_vector_repair(spark, sf0001).collect()}
    assert first == again and {r["origin"] for r in first.values()} >= {"kept"}
    assert all(len(r["embedding"]) == 16 for r in first.values())
