"""Session settings and shared storage locations.

Jobs that write intermediate or published tables put them under a shared
folder taken from the session: ``quarry.warehouse.dir`` when set, otherwise
``spark.checkpoint.dir`` (the folder a cluster names for lineage cuts and
job state), otherwise Spark's own warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "quarry.warehouse.dir"

# Settings the jobs are written for. AQE re-plans joins from runtime sizes
# (broadcast only below the measured threshold) and splits skewed shuffle
# partitions; ANSI mode makes bad casts fail loudly unless try_* is used.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the runtime SQL settings the jobs assume (idempotent)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and lineage cuts, from the session."""
    root = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/quarry/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext at the configured checkpoint folder if it has none."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/checkpoints")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: materialise to the shared folder and drop lineage.

    Used for iterative jobs (model fits, repeated trimming) so that a lost
    executor recomputes from the checkpoint, not from the first scan.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_to_executors(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Operators that run Python on executors (Arrow-batched model calls, NumPy
    partial sums) reference functions of this package. When the workers
    cannot import it (not installed there), it is zipped once per
    application on the driver and distributed with ``SparkContext.addPyFile``.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    # The probe must not reference this package, or unpickling it on a
    # worker would already need the import it tests.
    probe = sc.parallelize([0], 1).map(lambda _: __import__("importlib.util").util.find_spec("quarry") is not None)
    if probe.first():
        _SHIPPED.add(app)
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="quarry-code-")
    archive = os.path.join(out_dir, "quarry.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
