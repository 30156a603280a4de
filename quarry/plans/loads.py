"""Config-driven warehouse loads: one JSON spec describes one load.

A stage spec reads a CSV or JSON source with column types from a metadata
file (``column_name,data_type``), drops whole-row duplicates, diverts rows
with a null business key to a reject CSV, refuses the batch when a key still
holds two different rows, adds a surrogate key and a load instant, and
replaces the target table whole. A fact spec runs a SQL transform over stage
tables and applies type 1 (replace) or type 2 (history) loading.

Spec keys (JSON)::

    {"run_layer": "stage", "source_type": "csv" | "json" | "jsonl", "input_file": ...,
     "schema_path": ..., "unique_keys": [...], "surrogate_key": ...,
     "target_path": ..., "null_output_file": ..., "date_format": "yyyy-M-d",
     "collection_path": ...}

    {"run_layer": "processed", "sql_file": ..., "stage_tables": {"view": path},
     "unique_keys": [...], "surrogate_key": ..., "target_path": ..., "scd_type": 1 | 2}

A JSON source with a ``collection_path`` is first landed there as a document
collection. In the paths of a stage spec, ``{run}`` stands for the number of the
run, so the same specs serve every delivery; ``run_period`` runs a set of them.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.keys import surrogate_key
from quarry.operators import warehouse as wh
from quarry.operators.clean import qcol, quarantine_null_keys
from quarry.sources.tables import land_documents, scan_csv_typed, scan_json_typed, schema_from_metadata


@dataclass
class StageSpec:
    input_file: str
    schema_path: str
    target_path: str
    surrogate_key: str
    unique_keys: list[str] = field(default_factory=list)
    source_type: str = "csv"
    null_output_file: str | None = None
    date_format: str | None = None
    collection_path: str | None = None

    def for_run(self, run: int) -> "StageSpec":
        """The spec with the run's number in its paths."""
        paths = {f: getattr(self, f) for f in ("input_file", "null_output_file", "collection_path")}
        return replace(self, **{f: p.replace("{run}", str(run)) for f, p in paths.items() if p})


@dataclass
class FactSpec:
    sql_file: str
    stage_tables: dict[str, str]
    target_path: str
    surrogate_key: str
    unique_keys: list[str] = field(default_factory=list)
    scd_type: int = 2


class LoadRejected(RuntimeError):
    """A batch broke a key constraint; nothing of it was written."""


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file (spec or SQL) read through Spark, so it can live on
    the same shared storage as the data."""
    return spark.read.text(path, wholetext=True).first()[0]


def parse_spec(spec: dict) -> StageSpec | FactSpec:
    layer = spec.get("run_layer")
    body = {k: v for k, v in spec.items() if k != "run_layer"}
    if layer == "stage":
        if body.get("source_type", "csv") not in ("csv", "json", "jsonl"):
            raise ValueError(f"unknown source type {body.get('source_type')!r}")
        return StageSpec(**body)
    if layer == "processed":
        if int(body.get("scd_type", 2)) not in (1, 2):
            raise ValueError(f"unknown SCD type {body.get('scd_type')!r}")
        return FactSpec(**body)
    raise ValueError(f"unknown run layer {layer!r}")


def run_stage(spark: SparkSession, spec: StageSpec, as_of: dt.datetime | None = None) -> DataFrame:
    """Run one stage load and return the loaded table."""
    as_of = as_of or wh.run_instant()
    schema = schema_from_metadata(spark, spec.schema_path)
    if spec.source_type == "csv":
        rows = scan_csv_typed(spark, spec.input_file, schema, spec.date_format or "yyyy-M-d")
    else:
        source, lines = spec.input_file, spec.source_type == "jsonl"
        if spec.collection_path:
            texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
            land_documents(scan_json_typed(spark, source, texts, lines=lines), [], spec.collection_path)
            source, lines = spec.collection_path, True
        rows = scan_json_typed(spark, source, schema, spec.date_format or "d/M/yy", lines=lines)
    rows = rows.dropDuplicates()
    kept, rejected = quarantine_null_keys(rows, spec.unique_keys)
    if spec.null_output_file:
        rejected.write.mode("overwrite").option("header", True).option("escape", '"').csv(spec.null_output_file)
    key = surrogate_key(*spec.unique_keys) if spec.unique_keys else F.expr("uuid()")
    out = wh.audit_columns(kept.select(key.alias(spec.surrogate_key), *[qcol(c) for c in kept.columns]), "stage", as_of)
    if spec.unique_keys:
        clash = kept.groupBy(*[qcol(k) for k in spec.unique_keys]).count().filter("count > 1").limit(1).count()
        if clash:
            # The facts read every stage table, also one whose first batch is rejected.
            out.limit(0).write.mode("ignore").parquet(spec.target_path)
            raise LoadRejected(f"{spec.input_file}: a key of {spec.unique_keys} holds two different rows")
    out.write.mode("overwrite").parquet(spec.target_path)
    return spark.read.parquet(spec.target_path)


def run_fact(spark: SparkSession, spec: FactSpec, as_of: dt.datetime | None = None,
             run: int | None = None) -> DataFrame:
    """Run the SQL transform over the stage tables and load the fact."""
    as_of = as_of or wh.run_instant()
    for view, path in spec.stage_tables.items():
        spark.read.parquet(path).createOrReplaceTempView(view)
    incoming = spark.sql(read_text(spark, spec.sql_file))
    if int(spec.scd_type) == 1:
        out = wh.scd1_load(incoming, spec.unique_keys, spec.surrogate_key, as_of)
        out.write.mode("overwrite").parquet(spec.target_path)
        return spark.read.parquet(spec.target_path)
    table = wh.SnapshotTable(spark, spec.target_path)
    compare = [c for c in incoming.columns if c not in spec.unique_keys]
    current = table.read()
    if current is None:
        current = wh.scd1_load(incoming, spec.unique_keys, spec.surrogate_key, as_of).limit(0)
    merged = wh.scd2_merge(current, incoming, spec.unique_keys, compare, as_of, spec.surrogate_key)
    runs = table.applied_runs()
    table.publish(merged, run if run is not None else (max(runs) + 1 if runs else 1), as_of)
    return table.read()


def run_period(spark: SparkSession, spec_paths: Sequence[str], run: int, as_of: dt.datetime | None = None) -> list[str]:
    """Run all loads of one delivery: the stage specs, then the fact specs that have not seen this run.

    All specs are read before the first load, so an unknown layer, source type or
    history type changes no table. A rejected batch leaves its stage table as it
    was, and the other loads go on. Returns the inputs of the rejected batches.
    """
    as_of = as_of or wh.run_instant()
    specs = [parse_spec(json.loads(read_text(spark, path))) for path in spec_paths]
    rejected = []
    for spec in [s.for_run(run) for s in specs if isinstance(s, StageSpec)]:
        try:
            run_stage(spark, spec, as_of)
        except LoadRejected:
            rejected.append(spec.input_file)
    for spec in specs:
        if isinstance(spec, FactSpec) and not (int(spec.scd_type) == 2 and run in wh.SnapshotTable(spark, spec.target_path).applied_runs()):
            run_fact(spark, spec, as_of, run)
    return rejected


def run_load(spark: SparkSession, spec_path: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Read a JSON spec and run the load it describes."""
    spec = parse_spec(json.loads(read_text(spark, spec_path)))
    if isinstance(spec, StageSpec):
        return run_stage(spark, spec, as_of)
    return run_fact(spark, spec, as_of)
