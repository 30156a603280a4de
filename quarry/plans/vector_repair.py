"""Repair of the vector store: outdated and damaged chunk vectors are replaced, all others stay.

A repair never rewrites the given table. It writes the whole rows of the entities
that it changes to a folder of its own, then one record that names the folder.
Readers follow the records and take each entity from the last repair that holds
it, so they see an entity before or after its repair, never between.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.retrieval import chunk_text, embed_text, hashed_bag_of_words
from quarry.plans.retrieval import EMBED_DIM, chunk_vectors, transcripts
from quarry.session import new_run_dir
from quarry.sources.batches import kept_folder
from quarry.sources.tables import read_or_empty

COLUMNS = ["entity_id", "chunk_id", "chunk", "embedding", "built_at"]


def is_damaged(vector: Column, dimension: int) -> Column:
    """Whether a vector is missing, has another length, or holds an unknown value."""
    return vector.isNull() | (F.size(vector) != dimension) | F.exists(vector, lambda v: v.isNull() | F.isnan(v))


class RepairedVectors:
    """The given chunk vectors with all repairs recorded under ``path``. One repair runs at a time."""

    def __init__(self, spark: SparkSession, given: DataFrame, path: str):
        self.spark, self.path = spark, path
        # Rows of one entity and chunk number are copies.
        self.given = given.select(*COLUMNS).dropDuplicates(["entity_id", "chunk_id"])
        self.schema = T.StructType([*self.given.schema.fields, T.StructField("origin", T.StringType()), T.StructField("repair", T.IntegerType())])

    def repairs(self) -> list[str]:
        """Folders of the finished repairs, in order."""
        record = "repair int, folder string"
        return [r["folder"] for r in read_or_empty(self.spark, f"{self.path}/records", T.StructType.fromDDL(record), "json").orderBy("repair").collect()]

    def entries(self) -> DataFrame:
        """The store's rows with their origin; an entity whose text is now empty has one without a chunk."""
        given = self.given.withColumns({"origin": F.lit("kept"), "repair": F.lit(-1)})
        folders = self.repairs()
        if not folders:
            return given
        changed = self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{f}" for f in folders])
        last = changed.groupBy("entity_id").agg(F.max("repair").alias("repair"))
        return given.join(last.select("entity_id"), "entity_id", "left_anti").unionByName(changed.join(last, ["entity_id", "repair"], "left_semi"))

    def read(self) -> DataFrame:
        return self.entries().filter("chunk_id is not null").drop("repair")

    def repair(self, texts: DataFrame, encoder: Callable[[list[str]], list[list[float]]], dimension: int) -> int:
        """Rebuild entities whose text is newer than their oldest vector, and embed damaged chunks again.

        Returns how many entities changed. Only the new chunks and the damaged ones
        reach the encoder; its vectors must have ``dimension`` values.
        """
        number, now = len(self.repairs()), F.current_timestamp().cast("timestamp_ntz")
        entries = self.entries().drop("repair")
        oldest = entries.groupBy("entity_id").agg(F.min("built_at").alias("oldest"))
        outdated = texts.join(oldest, "entity_id").filter(F.col("stored_at") > F.col("oldest")).select("entity_id", "text", "stored_at")
        dates = outdated.select("entity_id", F.greatest(now, "stored_at").alias("built_at"))
        damaged = F.col("chunk_id").isNotNull() & is_damaged(F.col("embedding"), dimension)
        others = entries.join(outdated.select("entity_id"), "entity_id", "left_anti")
        touched = others.join(others.filter(damaged).select("entity_id").distinct(), "entity_id", "left_semi")

        todo = chunk_text(outdated, "entity_id", "text").withColumn("origin", F.lit("rebuilt")).unionByName(
            touched.filter(damaged).select("entity_id", "chunk_id", "chunk", F.lit("repaired").alias("origin")))
        wrong = F.raise_error(F.concat(F.lit(f"the encoder's vectors must have {dimension} values, not "), F.coalesce(F.size("embedding").cast("string"), F.lit("none"))))
        encoded = embed_text(todo, "chunk", encoder).withColumn("embedding", F.when(F.size("embedding") == dimension, F.col("embedding")).otherwise(wrong))
        new = encoded.join(dates, "entity_id", "left").withColumn("built_at", F.coalesce("built_at", now))
        # Without this row, readers would go on finding the old chunks of an entity that has none now.
        blank = ~F.coalesce("text", F.lit("")).rlike(r"(?U)\S")
        emptied = outdated.filter(blank).join(dates, "entity_id").select("entity_id", "built_at", F.lit("rebuilt").alias("origin"))
        kept = touched.filter(~damaged)
        folder = f"rows/{uuid.uuid4().hex}"
        rows = kept.unionByName(new).unionByName(emptied, allowMissingColumns=True).withColumn("repair", F.lit(number))
        rows.select(*[f.name for f in self.schema]).write.parquet(f"{self.path}/{folder}")
        changed = self.spark.read.schema(self.schema).parquet(f"{self.path}/{folder}").select("entity_id").distinct().count()
        if changed:
            self.spark.createDataFrame([(number, folder)], "repair int, folder string").coalesce(1).write.mode("append").json(f"{self.path}/records")
        return changed


def chunk_vector_repair(spark: SparkSession, data_dir: str, encoder: Callable | None = None, dimension: int = EMBED_DIM,
                        store_path: str | None = None) -> DataFrame:
    """The repaired vector store: each chunk and whether it was kept, rebuilt or repaired.

    Repairs are stored at ``store_path``. Without one they belong to the rows of
    the input and the default encoder, so a later run finds them and encodes nothing.
    """
    given, texts = chunk_vectors(spark, data_dir), transcripts(spark, data_dir)
    if store_path is None:
        job = f"vector_repair_{dimension}"
        store_path = kept_folder(spark, job, given, texts) if encoder is None else new_run_dir(spark, job)
    store = RepairedVectors(spark, given, store_path)
    store.repair(texts, encoder or hashed_bag_of_words(dimension), dimension)
    return store.read().drop("built_at")
