"""Streaming jobs bound to the named tables.

Each query streams the table's landing file(s) from ``data_dir`` into a
fresh folder of the shared root, drains what has landed, and returns the
resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import catalog as cat
from quarry.plans.retrieval import chunk_vectors
from quarry.session import new_run_dir
from quarry.streaming import jobs


def prescription_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "rx_ingest")
    jobs.ingest_prescriptions(spark, data_dir, "prescriptions.parquet", f"{root}/table", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/table").select(
        "rx_id", "doctor_id", "drug_name", "prescribed", "recorded_at", "ingested_at")


def prescription_daily_stream_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "rx_daily")
    jobs.count_prescriptions_daily(spark, data_dir, "prescriptions.parquet", f"{root}/counts",
                                   f"{root}/checkpoint")
    return jobs.read_daily_counts(spark, f"{root}/counts")


def question_nearest_chunk_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "question_stream")
    jobs.serve_nearest_chunks(spark, data_dir, "questions.parquet", chunk_vectors(spark, data_dir),
                              f"{root}/answers", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/answers").drop("batch_id")


def catalog_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "catalog_stream")
    jobs.stage_feed_files(spark, data_dir, "title_feed.parquet", f"{root}/warehouse", f"{root}/checkpoint")
    stage = cat.CatalogWarehouse(spark, f"{root}/warehouse").read_stage()
    return stage.select("platform", "show_id", "stage_sk", "extract_no", "title",
                        F.col("date_added").cast("timestamp_ntz"))
