"""The catalogue jobs end to end on the small odd tables (nulls, copies,
repeated keys): history laws, restart, backfill and stream agree."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators import warehouse as wh
from quarry.plans import catalog as cat
from quarry.plans import streams


@pytest.fixture(scope="module")
def built(spark, odd_dir):
    return cat.build_warehouse(spark, odd_dir)


def _rows(df, cols):
    return sorted(tuple(repr(v) for v in r) for r in df.select(*cols).collect())


def test_history_obeys_the_laws(built):
    fact = built.read_fact()
    assert wh.history_laws(fact, cat.FACT_KEYS).count() == 0
    assert wh.fact_constraint_violations(fact, cat.FACT_SK, cat.FACT_KEYS).count() == 0


def test_resume_and_backfill_equal_the_uninterrupted_load(spark, odd_dir, built):
    expected = _rows(built.read_fact(), cat.FACT_COLUMNS)
    assert _rows(cat.catalog_fact_resume(spark, odd_dir), cat.FACT_COLUMNS) == expected
    assert _rows(cat.catalog_fact_backfill(spark, odd_dir), cat.FACT_COLUMNS) == expected


def test_rerun_changes_nothing(spark, odd_dir, built):
    before = _rows(built.read_fact(), cat.FACT_COLUMNS)
    built.run_history(cat._feed(spark, odd_dir))  # every extract already committed
    last = max(built.fact.applied_runs())
    as_of = [a for e, a in cat.extract_instants(cat._feed(spark, odd_dir)) if e == last][0]
    built.apply_fact_run(last, as_of)  # re-applying the last extract
    assert _rows(built.read_fact(), cat.FACT_COLUMNS) == before


def test_stage_tables_hold_one_row_per_key_and_keep_failed_batches_out(spark, odd_dir, built):
    stage = built.read_stage()
    assert stage.groupBy("platform", "show_id").count().filter("count > 1").count() == 0
    assert stage.filter(F.col("show_id").isNull()).count() == 0
    validation = cat.catalog_stage_validation(spark, odd_dir)
    failed = {(r["platform"], r["extract_no"]) for r in validation.filter("status = 'failed'").collect()}
    loaded_from = {(r["platform"], r["extract_no"]) for r in stage.select("platform", "extract_no").distinct().collect()}
    assert not (failed & loaded_from)


def test_stream_of_extract_files_ends_at_the_batch_stage(spark, odd_dir, built):
    got = streams.catalog_feed_stream(spark, odd_dir)
    cols = ["platform", "show_id", "stage_sk", "extract_no", "title", "date_added"]
    assert _rows(got, cols) == _rows(built.read_stage(), cols)


def test_summary_counts_only_current_versions(spark, built):
    fact = built.read_fact()
    current = cat.kpi_summary(fact, True).agg(F.sum("total_titles")).first()[0]
    every = cat.kpi_summary(fact, False).agg(F.sum("total_titles")).first()[0]
    assert current == wh.scd2_current(fact).count() and every == fact.count()
