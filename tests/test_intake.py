"""Files named by entity and exports without a schema. The files here are made up for the tests."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.drift import gather_exports, schema_drift
from quarry.streaming.files import FileIntake, consultation_state


def test_each_file_is_taken_in_once(spark, tmp_path):
    sound, text = tmp_path / "sound", tmp_path / "text"
    sound.mkdir(), text.mkdir()
    intakes = [FileIntake(spark, str(tmp_path / f"taken{s}"), s) for s in (".wav", ".txt")]
    assert all(i.read().count() == 0 for i in intakes)
    names = {"PX 1": b"RIFF", "px+1": b"", "a%2Fb": bytes(range(256)), "50%": b"x"}
    for stem, body in names.items():
        (sound / f"{stem}.wav").write_bytes(body)
    (text / "px+1.txt").write_bytes("\n Ä line\r\n\n".encode())
    (text / "notes.md").write_text("of another kind")
    for run in (1, 2, 3):
        intakes[0].take_in(str(sound), run)
        intakes[1].take_in(str(text), run)
        if run == 1:
            (text / "a%2Fb.txt").write_text("")
            os.utime(text / "a%2Fb.txt", (0, 0))  # copied with an old date
    got = {r["entity_id"]: tuple(r)[1:] for r in consultation_state(*(i.read() for i in intakes)).collect()}
    assert {e: (r[0], r[2]) for e, r in got.items()} == {"PX 1": (4, 1), "px+1": (0, 1), "a/b": (256, 1), "50%": (1, 1)}
    assert {e: r[3:] for e, r in got.items()} == {"PX 1": (None, None, True), "px+1": ("\n Ä line\r\n\n", 1, False), "a/b": ("", 2, False), "50%": (None, None, True)}


def test_drift_is_reported_and_no_row_is_lost(spark, tmp_path):
    exports = {1: 'id,when,score,note\n1,2025-01-02 03:04:05,1.5,"two\nlines"\n2,,,\n',
               2: 'note,score,when,id,more\nx,1/10,2025-01-02,3,7\n,2.5,soon,4,8\n',
               3: "id,when,score\n5,,\n"}
    for name, body in exports.items():
        (tmp_path / str(name)).mkdir()
        (tmp_path / str(name) / "part.csv").write_text(body)
    declared = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("when", T.TimestampNTZType()),
                             T.StructField("score", T.DoubleType()), T.StructField("note", T.StringType())])
    rows, delivered = gather_exports(spark, {n: str(tmp_path / str(n)) for n in exports}, "export")
    assert sorted(r["id"] for r in rows.collect()) == ["1", "2", "3", "4", "5"]
    assert {r["score"] for r in rows.collect()} == {"1.5", None, "1/10", "2.5"}
    got = {tuple(r) for r in schema_drift(rows, delivered, declared, "export").collect()}
    assert got == {(2, "score", "type", "string", 1), (2, "when", "type", "string", 1), (2, "more", "extra", "bigint", 0), (3, "note", "missing", None, 0)}


def test_types_are_only_tried_on_columns_that_differ(spark, monkeypatch):
    rows = spark.createDataFrame([(1, "7", "x", "1.5", None), (2, "8", "y", "high", "3")], "export int, id string, name string, score string, more string")
    declared = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()), T.StructField("score", T.DoubleType())])
    tried, column = [], type(F.col("id"))
    cast = column.try_cast
    monkeypatch.setattr(column, "try_cast", lambda self, kind: tried.append((str(self), kind)) or cast(self, kind))
    got = {tuple(r) for r in schema_drift(rows, {1: ["id", "name", "score"], 2: ["id", "name", "score", "more"]}, declared, "export").collect()}
    assert got == {(2, "score", "type", "string", 1), (2, "more", "extra", "bigint", 0)}
    assert {c for c, kind in tried if kind == "timestamp_ntz"} == {str(F.col("score")), str(F.col("more"))}
