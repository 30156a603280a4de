"""Structured Streaming jobs.

Sources are folders of landing files (Parquet), read with a file-name
pattern. Each job keeps its progress and operator state in a checkpoint
folder, so a stopped job restarts where it left off. Sinks are either
Spark's exactly-once file sink, or ``foreachBatch`` writes that overwrite
the partition of their own micro-batch id, so a replayed micro-batch
replaces its earlier output instead of adding to it.

Every job can run continuously (``available_now=False``) or drain what has
landed and stop (``available_now=True``), which is how they are scheduled
as periodic jobs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.plans import catalog as cat
from quarry.plans.retrieval import nearest_chunks

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


def use_disk_state(spark: SparkSession) -> None:
    """Keep large streaming state (dedup keys) in RocksDB on local disk with
    checkpointed changes, instead of executor heap, unless the session
    already names a provider."""
    if not spark.conf.get(STATE_PROVIDER_CONF, None):
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


def landing_stream(spark: SparkSession, folder: str, pattern: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files, or folders of part files, in ``folder`` whose names
    match ``pattern``; the schema is taken from what is already there."""
    # In braces the path is a pattern, which may match single files as well as folders.
    path = f"{folder.rstrip('/')}/{{{pattern}}}"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` (replaced on replay)."""
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


# ---------------------------------------------------------------------------
# Prescription events


def ingest_prescriptions(spark: SparkSession, folder: str, pattern: str, target: str, checkpoint: str,
                         available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Append each distinct rx_id once to ``target``, however far apart its
    resends arrive; late events are kept.

    The dedup keys live in the checkpointed state store; the file sink
    commits each micro-batch atomically through its metadata log, so a
    restart neither loses nor repeats an rx_id.
    """
    use_disk_state(spark)
    events = landing_stream(spark, folder, pattern, max_files).dropDuplicates(["rx_id"])
    writer = (events.writeStream.format("parquet").option("path", target)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(writer, available_now)


def daily_count_increments(batch: DataFrame) -> DataFrame:
    """Per doctor and calendar day of recorded_at: new events and their
    Yes / No split, for one micro-batch of first-seen events."""
    return batch.groupBy("doctor_id", F.to_date("recorded_at").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count_if(F.col("prescribed") == "Yes").cast("bigint").alias("prescribed_yes"),
        F.count_if(F.col("prescribed") == "No").cast("bigint").alias("prescribed_no"))


def count_prescriptions_daily(spark: SparkSession, folder: str, pattern: str, target: str, checkpoint: str,
                              available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Maintain per-doctor daily counts of distinct events as an additive
    changelog: each micro-batch adds the counts of its first-seen rx_ids.

    No watermark drops anything, so rows arriving any number of days late
    are counted; the state is the set of rx_ids seen. Per-batch increments
    are aggregated map-side before the shuffle, so a hot prescriber's
    events collapse to one row per day and task. Read the result with
    :func:`read_daily_counts`.
    """
    use_disk_state(spark)
    events = landing_stream(spark, folder, pattern, max_files).dropDuplicates(["rx_id"])
    writer = (events.writeStream.foreachBatch(
        lambda batch, batch_id: write_batch_partition(daily_count_increments(batch), target, batch_id))
        .option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(writer, available_now)


def read_daily_counts(spark: SparkSession, target: str) -> DataFrame:
    """Current per-doctor daily counts: the sum of all increments."""
    return spark.read.parquet(target).groupBy("doctor_id", "day").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.sum("prescribed_yes").cast("bigint").alias("prescribed_yes"),
        F.sum("prescribed_no").cast("bigint").alias("prescribed_no"))


# ---------------------------------------------------------------------------
# Questions against a static vector store


def serve_nearest_chunks(spark: SparkSession, folder: str, pattern: str, vectors: DataFrame, target: str,
                         checkpoint: str, available_now: bool = True,
                         max_files: int | None = None) -> StreamingQuery:
    """Match each arriving question to its entity's nearest stored chunk.

    Every micro-batch runs the batch nearest-chunk join against the static
    store and replaces its own output partition, so results are appended
    exactly once per question across stops and restarts.
    """
    qs = landing_stream(spark, folder, pattern, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(nearest_chunks(batch, vectors, 1).drop("rank"), target, batch_id)

    writer = qs.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


# ---------------------------------------------------------------------------
# Catalogue extracts


def stage_feed_files(spark: SparkSession, folder: str, pattern: str, warehouse_root: str, checkpoint: str,
                     available_now: bool = True, max_files: int | None = None,
                     on_batch: Callable | None = None) -> StreamingQuery:
    """Load catalogue extract files as they land into the stage tables.

    A batch (platform, extract) can arrive in several files, and extracts out of order.
    All landed rows are kept, and for a platform that gets new ones, all of its extracts
    are judged by the rules of the batch stage load. Its table is then replaced by that of
    the newest valid one, in one step, also when a micro-batch is replayed.
    """
    w = cat.CatalogWarehouse(spark, warehouse_root)
    landed = f"{w.root}/_landed"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, landed, batch_id)
        everything = spark.read.schema(batch.schema).parquet(landed)
        # One row for each platform goes to every task, so a large platform stays in many tasks.
        arrived = F.broadcast(batch.select("platform").distinct())
        w.load_newest(everything.join(arrived, "platform", "left_semi"), cat.wh.run_instant())
        if on_batch is not None:
            on_batch(batch_id)

    writer = landing_stream(spark, folder, pattern, max_files).writeStream.foreachBatch(handle).option(
        "checkpointLocation", checkpoint)
    return _run(writer, available_now)
