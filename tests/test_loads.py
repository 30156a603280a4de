"""Config-driven stage and fact loads on small files written by the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from quarry.operators import warehouse as wh
from quarry.plans import loads
from quarry.sources import land_documents, scan_keyed_files, scan_sql

# Made-up catalogue rows for the tests.
CSV = ('title,show_id,type,date_added,release_year\n'
       '"Say ""hi""",s1,Movie,2021-7-4,2020\n'
       '"Two\nlines",s2,TV Show,2021-02-31,\n'
       '"Say ""hi""",s1,Movie,2021-7-4,2020\n'
       'Lost,,Movie,2020-01-01,2019\n')
JSON = ('[{"show_id": "j1", "type": "None", "title": "A", "date_added": "5/3/68", "release_year": "1999"},'
        ' {"show_id": null, "type": "Movie", "title": "B", "date_added": "5/3/69", "release_year": null},'
        ' {"show_id": "j2", "type": "Movie", "title": "C", "date_added": "31/02/21", "release_year": "2001"}]')
META = "column_name,data_type\nshow_id,str\ntype,str\ntitle,str\ndate_added,datetime\nrelease_year,int\n"


@pytest.fixture()
def files(tmp_path):
    (tmp_path / "feed.csv").write_text(CSV)
    (tmp_path / "feed.json").write_text(JSON)
    (tmp_path / "schema.csv").write_text(META)
    return tmp_path


def stage_spec(tmp, name, source, kind, fmt):
    return {"run_layer": "stage", "source_type": kind, "input_file": str(tmp / source),
            "schema_path": str(tmp / "schema.csv"), "unique_keys": ["show_id"], "surrogate_key": f"{name}_sk",
            "target_path": str(tmp / f"stage_{name}"), "null_output_file": str(tmp / f"nulls_{name}"),
            "date_format": fmt}


def test_csv_stage_binds_by_name_and_rejects_null_keys(spark, files):
    out = loads.run_stage(spark, loads.parse_spec(stage_spec(files, "a", "feed.csv", "csv", "yyyy-M-d")),
                          dt.datetime(2025, 1, 1))
    rows = {r["show_id"]: r for r in out.collect()}
    assert set(rows) == {"s1", "s2"}
    assert rows["s1"]["title"] == 'Say "hi"' and rows["s2"]["title"] == "Two\nlines"
    assert rows["s1"]["date_added"] == dt.datetime(2021, 7, 4) and rows["s2"]["date_added"] is None
    assert rows["s2"]["release_year"] is None and rows["s1"]["release_year"] == 2020
    assert rows["s1"]["a_sk"] == "8ddf8780-39b7-0767-c4a5-bcf4f0c4f65e"
    assert rows["s1"]["load_timestamp"] == dt.datetime(2025, 1, 1)
    rejects = spark.read.option("header", True).option("multiLine", True).csv(str(files / "nulls_a")).collect()
    assert [r["title"] for r in rejects] == ["Lost"]


def test_json_stage_keeps_none_text_and_day_first_dates(spark, files):
    out = loads.run_stage(spark, loads.parse_spec(stage_spec(files, "b", "feed.json", "json", "d/M/yy")))
    rows = {r["show_id"]: r for r in out.collect()}
    assert set(rows) == {"j1", "j2"}
    assert rows["j1"]["type"] == "None" and rows["j1"]["date_added"] == dt.datetime(2068, 3, 5)
    assert rows["j2"]["date_added"] is None


def test_conflicting_keys_fail_and_leave_the_table(spark, files):
    spec = loads.parse_spec(stage_spec(files, "c", "feed.csv", "csv", "yyyy-M-d"))
    loads.run_stage(spark, spec)
    (files / "bad.csv").write_text("show_id,type,title,date_added,release_year\nx1,Movie,A,,\nx1,Movie,B,,\n")
    bad = loads.parse_spec(stage_spec(files, "c", "bad.csv", "csv", "yyyy-M-d"))
    with pytest.raises(loads.LoadRejected):
        loads.run_stage(spark, bad)
    assert {r["show_id"] for r in spark.read.parquet(spec.target_path).collect()} == {"s1", "s2"}


def test_unknown_layer_or_type_is_an_error():
    with pytest.raises(ValueError):
        loads.parse_spec({"run_layer": "gold"})
    with pytest.raises(ValueError):
        loads.parse_spec({"run_layer": "processed", "scd_type": 3, "sql_file": "", "stage_tables": {},
                          "target_path": "", "surrogate_key": ""})


def test_fact_loads(spark, files):
    a = loads.run_stage(spark, loads.parse_spec(stage_spec(files, "a", "feed.csv", "csv", "yyyy-M-d")))
    b = loads.run_stage(spark, loads.parse_spec(stage_spec(files, "b", "feed.json", "json", "d/M/yy")))
    (files / "fact.sql").write_text(
        "SELECT a_sk AS stage_layer_sk, 'a' AS platform, title, release_year FROM stage_a\n"
        "UNION SELECT b_sk, 'b', title, release_year FROM stage_b")
    spec = {"run_layer": "processed", "sql_file": str(files / "fact.sql"),
            "stage_tables": {"stage_a": str(files / "stage_a"), "stage_b": str(files / "stage_b")},
            "unique_keys": ["stage_layer_sk", "platform"], "surrogate_key": "fact_sk",
            "target_path": str(files / "fact2"), "scd_type": 2}
    (files / "spec.json").write_text(json.dumps(spec))
    first = loads.run_load(spark, str(files / "spec.json"), dt.datetime(2025, 1, 1))
    assert first.count() == a.count() + b.count()
    again = loads.run_load(spark, str(files / "spec.json"), dt.datetime(2025, 2, 1))
    assert again.count() == first.count()
    assert wh.history_laws(again, ["stage_layer_sk", "platform"]).count() == 0
    spec1 = dict(spec, scd_type=1, target_path=str(files / "fact1"))
    one = loads.run_fact(spark, loads.parse_spec(spec1), dt.datetime(2025, 3, 1))
    assert one.count() == first.count() and one.filter(F.col("effective_to") != wh.high_date()).count() == 0


def test_documents_keyed_files_and_sql(spark, tmp_path):
    df = spark.createDataFrame([("k1", "None"), ("k1", "None"), (None, "x")], "k string, v string")
    back = land_documents(df, ["k"], str(tmp_path / "docs"), str(tmp_path / "rej"))
    assert back.collect() == [("k1", "None")]
    (tmp_path / "media").mkdir()
    (tmp_path / "media" / "ABC1.txt").write_text("HELLO")
    (tmp_path / "media" / "ABC2.wav").write_bytes(b"RIFF")
    texts = scan_keyed_files(spark, str(tmp_path / "media"), ".txt", as_text=True).collect()
    assert texts == [("ABC1", "HELLO")]
    back.createOrReplaceTempView("docs_view")
    assert scan_sql(spark, "docs_view").count() == 1
    assert scan_sql(spark, "SELECT COUNT(*) AS n FROM docs_view").first()["n"] == 1


def test_a_wrong_spec_stops_the_period_before_any_load(spark, tmp_path):
    good = {"run_layer": "stage", "input_file": "none", "schema_path": "none", "target_path": str(tmp_path / "stage"), "surrogate_key": "sk"}
    wrong = [{"run_layer": "other"}, {**good, "source_type": "xml"}, {"run_layer": "processed", "sql_file": "", "stage_tables": {}, "target_path": "", "surrogate_key": "sk", "scd_type": 3}]
    (tmp_path / "good").write_text(json.dumps(good))
    for i, spec in enumerate(wrong):
        (tmp_path / f"wrong{i}").write_text(json.dumps(spec))
        with pytest.raises(ValueError, match="unknown"):
            loads.run_period(spark, [str(tmp_path / "good"), str(tmp_path / f"wrong{i}")], 1)
    assert not (tmp_path / "stage").exists()
