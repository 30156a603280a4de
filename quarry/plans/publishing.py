"""What is kept and published beside the title fact: the archive of extracts as
delivered, the KPI summary kept current run by run, and the document collection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import warehouse as wh
from quarry.plans import catalog
from quarry.session import new_run_dir
from quarry.sources.batches import BatchArchive
from quarry.sources.tables import land_documents, read_or_empty, read_table

SUMMARY_KEY = "ott_platform"
PERSON_LISTS = {"directors": "director", "cast": "cast", "countries": "country", "categories": "categories"}


# ---------------------------------------------------------------------------
# Archive of extracts


def extract_archive(spark: SparkSession, root: str, feed: DataFrame) -> BatchArchive:
    """The archive of platform extracts under ``root``: the feed's columns and the instant of the append."""
    schema = T.StructType([*feed.select(*[F.col(f"`{c}`") for c in catalog.FEED_COLUMNS]).schema, T.StructField("load_timestamp", T.TimestampNTZType())])
    return BatchArchive(spark, root, schema, catalog.BATCH_COLS)


def archive_extracts(archive: BatchArchive, feed: DataFrame) -> BatchArchive:
    """Append every extract of the feed in order, all platforms of an extract at once."""
    for extract_no, _ in catalog.extract_instants(feed):
        archive.append(feed.filter(F.col("extract_no") == extract_no), {"load_timestamp": wh.run_instant()})
    return archive


def catalog_extract_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every platform extract as delivered, each exactly once, with the instant of its append."""
    feed = read_table(spark, data_dir, "title_feed")
    return archive_extracts(extract_archive(spark, new_run_dir(spark, "extract_archive"), feed), feed).read()


# ---------------------------------------------------------------------------
# Summary kept current


class StoredSummary:
    """The KPI summary as a table with a folder for each platform.

    A refresh replaces the folders of platforms for which a run opened a
    version; the files of all others stay as they are.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.path = spark, root
        cells = catalog.kpi_summary(spark.createDataFrame([], catalog.FACT_SCHEMA)).schema
        self.schema = T.StructType([*cells, T.StructField("refreshed_in_run", T.IntegerType())])

    def refresh(self, fact: DataFrame, run: int, as_of) -> None:
        """Bring the summary up to date after ``run``, which opened its versions at ``as_of``."""
        opened = fact.filter(F.col("effective_from") == wh.ts_literal(as_of)).select(SUMMARY_KEY).distinct()
        cells = catalog.kpi_summary(fact.join(F.broadcast(opened), SUMMARY_KEY, "left_semi"))
        cells = cells.withColumn("refreshed_in_run", F.lit(run))
        cells.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(SUMMARY_KEY).parquet(self.path)

    def read(self) -> DataFrame:
        """The stored cells; none before the first refresh."""
        return read_or_empty(self.spark, self.path, self.schema).select(*self.schema.names)


def catalog_summary_refresh_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI summary after all runs of the fact load, refreshed after each for the platforms that changed in it."""
    feed = read_table(spark, data_dir, "title_feed")
    warehouse = catalog.CatalogWarehouse(spark, new_run_dir(spark, "catalog"))
    summary = StoredSummary(spark, warehouse.summary_path)
    for run, as_of in catalog.extract_instants(feed):
        warehouse.run_history(feed, max_runs=1)
        summary.refresh(warehouse.read_fact(run), run, as_of)
    return summary.read()


# ---------------------------------------------------------------------------
# Document collection


def title_records(history: DataFrame) -> DataFrame:
    """One nested record for each title: its open version's texts as lists, and all its versions in order."""
    version = F.struct("effective_from", "title", "rating", "num_seasons")
    now = F.struct("type", "title", "release_year", *[catalog.listed(F.col(f"`{c}`")).alias(name) for name, c in PERSON_LISTS.items()])
    grouped = history.groupBy(*catalog.FACT_KEYS).agg(
        F.max_by(now, F.struct("effective_to", "effective_from")).alias("now"), F.array_sort(F.collect_list(version)).alias("versions"))
    return grouped.select(*catalog.FACT_KEYS, "now.*", "versions")


def title_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue as a collection of JSON documents, read back from where it is stored."""
    root = new_run_dir(spark, "title_documents")
    history = catalog.materialized_history(spark, data_dir)
    return land_documents(title_records(history), catalog.FACT_KEYS, f"{root}/titles", f"{root}/rejects")
