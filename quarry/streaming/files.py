"""Files that are named by what they belong to, each taken in once.

Recordings and transcripts of consultations arrive in folders as
``<entity_id>.wav`` and ``<entity_id>.txt``. A character that a file name can't
hold is written as ``%`` and its hexadecimal code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.tables import read_or_empty

BINARY_FILE = "path string, modificationTime timestamp, length long, content binary"


def decoded(text: Column) -> Column:
    """The text with ``%`` codes as characters; a plus sign stays one, and so does a text that isn't so coded."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def entity_of(path: Column, suffix: str) -> Column:
    """The entity that a file is named by."""
    name = F.substring_index(path, "/", -1)
    return decoded(F.left(name, F.char_length(name) - len(suffix)))


class FileIntake:
    """A table under ``root`` of all files with one suffix that have arrived in a folder.

    Spark's file stream remembers which files it has read, also over restarts,
    and its table shows a batch of files whole or not at all. So a run reads
    only what is new, and a run that was stopped is finished by the next one.
    Spark skips files without content; they are added from the stream's own list
    of the files it has seen.
    """

    def __init__(self, spark: SparkSession, root: str, suffix: str):
        self.spark, self.suffix = spark, suffix
        self.table, self.progress, self.empty = f"{root}/files", f"{root}/progress", f"{root}/empty"
        self.schema = T.StructType([T.StructField("entity_id", T.StringType()), T.StructField("content", T.BinaryType()), T.StructField("run", T.IntegerType())])

    def take_in(self, folder: str, run: int) -> None:
        """Read the files that no earlier run has read, and note ``run`` with them."""
        # Without a limit on their age, files that are copied here with an old date count too.
        files = (self.spark.readStream.format("binaryFile").schema(BINARY_FILE).option("pathGlobFilter", f"*{self.suffix}")
                 .option("maxFileAge", "36500d").load(folder))
        rows = files.select(entity_of(F.col("path"), self.suffix).alias("entity_id"), "content", F.lit(run).alias("run"))
        (rows.writeStream.format("parquet").option("checkpointLocation", self.progress).trigger(availableNow=True)
         .start(self.table).awaitTermination())
        seen = read_or_empty(self.spark, f"{self.progress}/sources/0", T.StructType([T.StructField("path", T.StringType())]), "json")
        names = seen.filter("path is not null").select(entity_of(decoded(F.col("path")), self.suffix).alias("entity_id")).distinct()
        without = names.join(self.read().select("entity_id"), "entity_id", "left_anti")
        without.select("entity_id", F.lit(b"").alias("content"), F.lit(run).alias("run")).write.mode("append").parquet(self.empty)

    def read(self) -> DataFrame:
        """entity_id, content and run of every file taken in so far."""
        return read_or_empty(self.spark, self.table, self.schema).unionByName(read_or_empty(self.spark, self.empty, self.schema))


def consultation_state(recordings: DataFrame, transcripts: DataFrame) -> DataFrame:
    """What has arrived for each entity, and whether its recording still needs transcribing."""
    sound = recordings.select("entity_id", F.octet_length("content").cast("bigint").alias("recording_bytes"),
                              F.md5("content").alias("recording_md5"), F.col("run").alias("recording_run"))
    text = transcripts.select("entity_id", F.decode("content", "UTF-8").alias("transcript"), F.col("run").alias("transcript_run"))
    return sound.join(text, "entity_id", "full_outer").withColumn("to_transcribe", F.col("recording_run").isNotNull() & F.col("transcript_run").isNull())
