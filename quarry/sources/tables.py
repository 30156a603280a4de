"""Typed scans and sinks.

CSV and JSON are read as text first and then cast by column *name*, because
Spark binds a CSV schema by position; binding by name keeps a reordered header
correct. Empty integer cells become null; malformed ones fail the cast (ANSI).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.dates import parse_date

# Type words used by column metadata files (header ``column_name,data_type``).
METADATA_TYPES = {
    "str": T.StringType(),
    "int": T.IntegerType(),
    "float": T.DoubleType(),
    "datetime": T.TimestampNTZType(),
    "bool": T.BooleanType(),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """The table at ``path``, or one without rows if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def schema_from_metadata(spark: SparkSession, path: str) -> T.StructType:
    """Build a StructType from a ``column_name,data_type`` CSV file.

    The file has one row per column, so it is tiny; it is read through Spark
    so that it can live on the same shared storage as the data.
    """
    rows = spark.read.csv(path, header=True).collect()
    fields = []
    for row in rows:
        kind = row["data_type"].strip()
        if kind not in METADATA_TYPES:
            raise ValueError(f"unknown column type {kind!r} for {row['column_name']!r}")
        fields.append(T.StructField(row["column_name"].strip(), METADATA_TYPES[kind], True))
    return T.StructType(fields)


def cast_to_schema(df: DataFrame, schema: T.StructType, date_format: str = "yyyy-M-d") -> DataFrame:
    """Cast each column, by name, to its declared type.

    Text columns are kept as is. Integer text is trimmed; empty text is null.
    Timestamps parse with ``date_format`` and give null when they do not parse.
    Columns absent from the schema are kept unchanged.
    """
    exprs: list[Column] = []
    declared = {f.name: f.dataType for f in schema.fields}
    for name in df.columns:
        kind = declared.get(name)
        col = F.col(f"`{name}`")
        if kind is None or isinstance(kind, T.StringType):
            exprs.append(col.alias(name))
        elif isinstance(kind, T.TimestampNTZType):
            exprs.append(parse_date(col.cast("string"), date_format).alias(name))
        else:
            text = F.trim(col.cast("string"))
            exprs.append(F.when(text == "", F.lit(None)).otherwise(text).cast(kind).alias(name))
    return df.select(*exprs)


def scan_csv_typed(spark: SparkSession, path: str, schema: T.StructType,
                   date_format: str = "yyyy-M-d") -> DataFrame:
    """Read a headed CSV (quoted fields, embedded newlines) with declared types.

    Multi-line CSV files cannot be split, so large inputs should arrive as many
    files; each file is one task.
    """
    raw = (spark.read.option("header", True).option("multiLine", True)
           .option("escape", '"').option("inferSchema", False).csv(path))
    return cast_to_schema(raw, schema, date_format)


def scan_json_typed(spark: SparkSession, path: str, schema: T.StructType,
                    date_format: str = "d/M/yy", lines: bool = False) -> DataFrame:
    """Read JSON records with declared types; dates parse with ``date_format``.

    A file holds an array of records, or with ``lines`` one record on each line;
    only the latter can be split between tasks.
    Values are read as text and cast by name, so nulls stay null (they never
    become the text 'None'), and a literal text 'None' stays text.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = spark.read.schema(text_schema).option("multiLine", not lines).json(path)
    return cast_to_schema(raw, schema, date_format)


def scan_keyed_files(spark: SparkSession, path: str, suffix: str,
                     as_text: bool = False) -> DataFrame:
    """One row per file under ``path`` ending in ``suffix``, keyed by the file stem.

    Returns ``(entity_id, content)`` with binary content, or ``(entity_id, text)``
    with UTF-8 text when ``as_text`` is set.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}")
             .option("recursiveFileLookup", True).load(path))
    stem = F.regexp_extract(F.col("path"), r"([^/]+)" + _regex_quote(suffix) + "$", 1)
    out = files.select(stem.alias("entity_id"), F.col("content"))
    if as_text:
        out = out.select("entity_id", F.decode("content", "UTF-8").alias("text"))
    return out


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


#: How documents write nulls and instants.
DOCUMENTS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def land_documents(df: DataFrame, keys: list[str], target: str,
                   rejects: str | None = None) -> DataFrame:
    """Replace a JSON document collection with the deduplicated rows whose
    keys are all present, and read it back with the same schema.

    Records may be nested. Rows with a null key are written to ``rejects`` as
    documents of their own when given. Nulls are written as such, so null, empty
    text and empty lists stay apart, and timestamps keep their microseconds.
    """
    distinct = df.dropDuplicates()
    bad = F.lit(False)
    for k in keys:
        bad = bad | F.col(f"`{k}`").isNull()
    if rejects:
        distinct.filter(bad).write.mode("overwrite").options(**DOCUMENTS).json(rejects)
    distinct.filter(~bad).write.mode("overwrite").options(**DOCUMENTS).json(target)
    return df.sparkSession.read.schema(df.schema).options(**DOCUMENTS).json(target)


def scan_sql(spark: SparkSession, query_or_table: str) -> DataFrame:
    """The result of a SQL statement, or a catalog table or view by name."""
    text = query_or_table.strip()
    if " " in text or "\n" in text:
        return spark.sql(text)
    return spark.table(text)


def scan_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 8) -> DataFrame:
    """Read a database table in parallel: with a numeric ``partition_column``
    and its bounds, Spark issues ``partitions`` range queries instead of one."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()


def sink_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None,
              batch_size: int = 10_000) -> None:
    """Write to a database table in batched inserts from every partition.

    ``mode='overwrite'`` truncates and reloads the table. Each partition
    commits on its own, unlike a single insert transaction.
    """
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", batch_size).option("truncate", mode == "overwrite").mode(mode))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
