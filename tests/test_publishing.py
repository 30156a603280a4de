"""The extract archive, the summary kept current, and the title documents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators import warehouse as wh
from quarry.plans import catalog, publishing
from quarry.session import new_run_dir
from quarry.sources import read_table


@pytest.fixture(scope="module")
def feed(spark, sf0001):
    return read_table(spark, sf0001, "title_feed").cache()


def test_archive_keeps_each_extract_once(spark, feed, tmp_path):
    archive = publishing.extract_archive(spark, str(tmp_path), feed)
    late = feed.filter("extract_no = 1 and platform = 'duskreel'")
    assert archive.append(late.drop("description"), {"description": "not delivered"}) == 1
    publishing.archive_extracts(archive, feed)
    once = archive.read().collect()
    assert archive.append(feed) == 0
    assert sorted(map(repr, archive.read().collect())) == sorted(map(repr, once))
    # Rows of a stopped write lie in a folder that no record names.
    feed.withColumn("load_timestamp", F.lit(None).cast("timestamp_ntz")).write.parquet(f"{tmp_path}/rows/stopped")
    rows = archive.read()
    assert rows.filter("description = 'not delivered'").count() == late.count()
    rest = rows.filter("not (extract_no = 1 and platform = 'duskreel')").select(*feed.columns)
    expected = feed.filter("not (extract_no = 1 and platform = 'duskreel')")
    assert rest.exceptAll(expected).count() == expected.exceptAll(rest).count() == 0
    assert rows.groupBy("platform", "extract_no").agg(F.count_distinct("load_timestamp").alias("n")).filter("n > 1").count() == 0


def test_summary_refreshes_only_platforms_that_changed(spark, feed, tmp_path):
    warehouse = catalog.CatalogWarehouse(spark, str(tmp_path))
    summary = publishing.StoredSummary(spark, warehouse.summary_path)
    assert summary.read().count() == 0
    # One platform delivers nothing new after the first extract.
    some = feed.filter("extract_no = 1 or extract_no = 2 and platform != 'aurora_tv'")
    for run, as_of in catalog.extract_instants(some):
        warehouse.run_history(some, max_runs=1)
        summary.refresh(warehouse.read_fact(run), run, as_of)
    cells = summary.read().cache()
    full = catalog.kpi_summary(warehouse.read_fact())
    assert cells.drop("refreshed_in_run").exceptAll(full).count() == full.exceptAll(cells.drop("refreshed_in_run")).count() == 0
    runs = {r[0]: r[1] for r in cells.groupBy("ott_platform").agg(F.collect_set("refreshed_in_run")).collect()}
    assert runs["aurora_tv"] == [1] and [2] in runs.values()
    before = sorted(map(repr, cells.collect()))
    summary.refresh(warehouse.read_fact(run), run, as_of)
    assert sorted(map(repr, summary.read().collect())) == before


def test_documents_come_back_as_they_were(spark):
    day = "timestamp_ntz'2024-01-02 03:04:05.678901'"
    versions = [("a", "x", "Ann, , Bo ,Ann", None, 'Say "hi",\nÉva', f"{day}", wh.high_date()), ("b", "x", " , ", "", None, f"{day}", wh.high_date()),
                ("a", "x", "Old", "Old", "Old", "timestamp_ntz'2023-01-01'", F.expr(day))]
    history = None
    for sk, platform, director, country, title, start, end in versions:
        given = {"stage_layer_sk": sk, "ott_platform": platform, "director": director, "country": country, "title": title}
        row = spark.range(1).select(*[(end if f.name == "effective_to" else F.expr(start) if f.name == "effective_from" else F.lit(given.get(f.name))).cast(f.dataType).alias(f.name)
                                      for f in catalog.FACT_SCHEMA])
        history = row if history is None else history.unionByName(row)
    records = publishing.title_records(history)
    path = new_run_dir(spark, "documents")
    for _ in range(2):
        back = publishing.land_documents(records, catalog.FACT_KEYS, path)
        assert sorted(back.collect()) == sorted(records.collect()) and back.schema.simpleString() == records.schema.simpleString()
    a, b = sorted(back.collect())
    assert (a["directors"], a["countries"], a["title"], a["cast"]) == (["Ann", "Bo", "Ann"], None, 'Say "hi",\nÉva', None)
    assert [v["title"] for v in a["versions"]] == ["Old", 'Say "hi",\nÉva'] and a["versions"][1]["effective_from"].microsecond == 678901
    assert (b["directors"], b["countries"], b["title"]) == ([], [], None)
