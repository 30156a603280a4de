"""Edge cases with expected values worked out by hand."""

import math

import numpy as np
from pyspark.sql import functions as F

from quarry.functions.codes import map_code_ranges
from quarry.functions.dates import parse_day_first_date, parse_iso_date
from quarry.operators import profile
from quarry.operators.features import fit_categories, vif_from_gram
from quarry.operators.retrieval import call_model_isolated
from quarry.plans.retrieval import AppendOnlyStore, fill_transcripts
from quarry.streaming import jobs


def test_dates_and_codes_take_whole_texts_only(spark):
    df = spark.createDataFrame([("2024-1-2",), ("2024-1-2\n",)], "t string")
    assert [r[0] is None for r in df.select(parse_iso_date(F.col("t"))).collect()] == [False, True]
    df = spark.createDataFrame([("2/1/24",), ("2/1/24\n",)], "t string")
    assert [r[0] is None for r in df.select(parse_day_first_date(F.col("t"))).collect()] == [False, True]
    df = spark.createDataFrame([("250.83",), ("250D",), ("V57",), ("1e2",), (None,)], "c string")
    assert [r[0] for r in df.select(map_code_ranges(F.col("c"))).collect()] == [3, 0, 18, 0, 0]


def test_density_of_a_constant_class_is_null(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 1.0), ("b", 3.0)], "class string, x double")
    rows = profile.density_by_group(df, ["x"], "class", points=3).collect()
    assert all((r["density"] is None) == (r["label"] == "a") for r in rows)


def test_vif_is_null_for_dependent_features_only():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(50, 4))
    x[:, 2] = x[:, 0] + x[:, 1]
    got = vif_from_gram(x.T @ x)
    rest = x[:, :2]
    residual = x[:, 3] - rest @ np.linalg.lstsq(rest, x[:, 3], rcond=None)[0]
    assert got[:3] == [None] * 3
    assert math.isclose(got[3], x[:, 3] @ x[:, 3] / (residual @ residual), rel_tol=1e-9)


def test_many_categories_are_all_fitted(spark):
    assert len(fit_categories(spark.range(5300).select("id"), ["id"])["id"]) == 5300


def fails(_):
    raise ValueError("no sound")


def test_model_errors_keep_their_message(spark):
    df = spark.createDataFrame([(1, "x")], "k long, t string")
    assert call_model_isolated(df, "k", "t", fails).first()["error"] == "no sound"


def test_a_later_run_finds_stored_transcripts(spark, tmp_path):
    # Invented recordings: their bytes are the words spoken.
    base = spark.createDataFrame([("a", "A", None)], "entity_id string, text string, stored_at timestamp_ntz")
    media = spark.createDataFrame([("a", b"x"), ("b", b"y")], "entity_id string, content binary")
    first = fill_transcripts(spark, AppendOnlyStore(spark, base, str(tmp_path / "t")), media, lambda b: bytes(b).decode())
    assert {(r.entity_id, r.origin, r.text) for r in first.collect()} == {("a", "stored", "A"), ("b", "transcribed", "y")}
    again = fill_transcripts(spark, AppendOnlyStore(spark, base, str(tmp_path / "t")), media, fails)
    assert {(r.entity_id, r.origin, r.text) for r in again.collect()} == {("a", "stored", "A"), ("b", "stored", "y")}


def test_streams_read_a_table_of_part_files(spark, sf0001, tmp_path):
    rx = spark.read.parquet(f"{sf0001}/prescriptions.parquet")
    rx.repartition(3).write.parquet(str(tmp_path / "in/prescriptions.parquet"))
    jobs.ingest_prescriptions(spark, str(tmp_path / "in"), "prescriptions.parquet", str(tmp_path / "out"), str(tmp_path / "c"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == rx.select("rx_id").distinct().count()


def test_feed_stream_equals_batch_load_for_split_and_late_files(spark, sf0001, tmp_path):
    from quarry.plans.catalog import CatalogWarehouse

    feed = spark.read.parquet(f"{sf0001}/title_feed.parquet")
    inbox = str(tmp_path / "feed")
    half = F.pmod(F.xxhash64("show_id", "title"), F.lit(2))
    for n, part in enumerate([feed.filter((F.col("extract_no") != 2) & (half == 0)), feed.filter(F.col("extract_no") == 2), feed.filter((F.col("extract_no") != 2) & (half == 1))]):
        part.coalesce(1).write.mode("append").parquet(inbox)
        jobs.stage_feed_files(spark, inbox, "*.parquet", str(tmp_path / "w"), str(tmp_path / "c"))
    want = CatalogWarehouse(spark, str(tmp_path / "batch")).load_stages(feed).read_stage()
    got = CatalogWarehouse(spark, str(tmp_path / "w")).read_stage()
    key = ["platform", "show_id", "extract_no", "title"]
    assert sorted(map(str, got.select(key).collect())) == sorted(map(str, want.select(key).collect()))
