"""Tables that are written once: an archive that grows batch by batch, and results kept for as long as their input stays."""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.columns import qcol
from quarry.session import shared_root
from quarry.sources.tables import read_or_empty


class BatchArchive:
    """Batches of rows under ``root``, told apart by the values of ``batch_cols``.

    An append writes its new batches into a folder of their own and then one
    record that names the folder and them. Readers follow the records, so they
    see a batch whole or not at all; what a stopped write left behind is never
    read, and no append touches earlier folders. One writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, batch_cols: Sequence[str]):
        self.spark, self.root, self.schema, self.batch_cols = spark, root.rstrip("/"), schema, list(batch_cols)
        self.record = T.StructType([T.StructField("folder", T.StringType()), T.StructField("written_at", T.StringType()),
                                    T.StructField("batches", T.ArrayType(T.StructType([schema[c] for c in self.batch_cols])))])

    def records(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/records", self.record, "json")

    def batches(self) -> DataFrame:
        """The batches in the archive, one row each."""
        return self.records().select(F.inline("batches"))

    def append(self, rows: DataFrame, defaults: Mapping[str, object] | None = None) -> int:
        """Add those batches of ``rows`` that are not in the archive yet; returns how many.

        Columns are matched by name. Those that ``rows`` lacks are filled with
        their default, or null.
        """
        keys = [qcol(c) for c in self.batch_cols]
        found = rows.select(*keys).distinct()
        known = self.batches()
        same = [found[c].eqNullSafe(known[c]) for c in self.batch_cols]
        new = found.join(known, same, "left_anti").collect()
        if not new:
            return 0
        defaults = defaults or {}
        columns = [qcol(f.name) if f.name in rows.columns else F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name) for f in self.schema]
        wanted = F.lit(False)
        for batch in new:
            this = F.lit(True)
            for name, value in zip(self.batch_cols, batch):
                this = this & qcol(name).eqNullSafe(F.lit(value))
            wanted = wanted | this
        folder = f"rows/{uuid.uuid4().hex}"
        rows.filter(wanted).select(*columns).write.parquet(f"{self.root}/{folder}")
        record = (folder, dt.datetime.now(dt.timezone.utc).isoformat(), [tuple(b) for b in new])
        self.spark.createDataFrame([record], self.record).coalesce(1).write.mode("append").json(f"{self.root}/records")
        return len(new)

    def read(self) -> DataFrame:
        folders = [f"{self.root}/{r['folder']}" for r in self.records().select("folder").collect()]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)


def content_mark(table: DataFrame) -> str:
    """A checksum of a table's rows, whatever their order; one pass over them."""
    # Two sums with different seeds: the order of rows doesn't matter, and repeated rows count.
    columns = [qcol(c) for c in table.columns]
    sums = [F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(20,0)")) for seed in (1, 2)]
    row = table.agg(F.count(F.lit(1)), *sums).first()
    return hashlib.md5(repr(tuple(row)).encode()).hexdigest()


def kept_folder(spark: SparkSession, job: str, *inputs: DataFrame) -> str:
    """The shared folder for what a job makes from these inputs; other rows lead to another folder."""
    return f"{shared_root(spark)}/quarry/{job}/" + "-".join(map(content_mark, inputs))


def built_once(spark: SparkSession, job: str, source: DataFrame, build: Callable[[], DataFrame]) -> DataFrame:
    """The stored result of ``build``, which runs only if no earlier call has stored one for the same rows of ``source``."""
    root = kept_folder(spark, job, source)
    record = T.StructType([T.StructField("folder", T.StringType())])
    done = read_or_empty(spark, f"{root}/done", record, "json").collect()
    if not done:
        folder = uuid.uuid4().hex
        build().write.parquet(f"{root}/{folder}")
        done = [(folder,)]
        spark.createDataFrame(done, record).coalesce(1).write.mode("append").json(f"{root}/done")
    return spark.read.parquet(f"{root}/{done[0][0]}")
