"""Session settings the jobs rely on, and the shared work folder.

Every business instant is UTC, so the session time zone must be UTC for
zoneless text and for calendar days. Adaptive execution is left on so joins
switch to broadcast only when a side is measured small at run time and skewed
shuffle partitions are split. The JVM never compiles a method of more than 8000
bytes, and typing a wide feed in one generated method takes more; beyond that
limit Spark generates several small ones instead.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the UTC time zone and adaptive execution settings to a session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _checkpoint_dir(spark: SparkSession) -> str | None:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    return current or None


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Outputs, stream checkpoints and lineage cuts go below it. On a local
    master with no setting, a fresh temporary folder is taken and registered;
    on a cluster an unset folder is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    root = _checkpoint_dir(spark)
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
    root = tempfile.mkdtemp(prefix="shelfwise-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared work folder when the context has no folder yet."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = os.path.join(work_dir(spark).rstrip("/"), "shelfwise", "_lineage_cuts")
    spark.sparkContext.setCheckpointDir(root)
    return root


def cut_lineage(df):
    """Materialise ``df`` reliably in the checkpoint folder and continue from the stored copy.

    Used for small shared intermediates (aggregates sized by items and days)
    that several parts of one plan read, so the upstream pipeline runs once
    and a lost executor recovers from the stored files, not by recomputation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of one job, below the work folder."""
    return os.path.join(work_dir(spark).rstrip("/"), "shelfwise", job, uuid.uuid4().hex)


_SHIPPED_FLAG = "shelfwise.code.shipped"


def ship_code(spark: SparkSession) -> None:
    """Make this package importable in Python workers (as ``--py-files`` would), once per session.

    Grouped pandas jobs pickle functions by module reference, so executors
    need the package. It is zipped on the driver and handed to Spark, which
    distributes it to every executor.
    """
    if spark.conf.get(_SHIPPED_FLAG, "false") == "true":
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="shelfwise-code-")
    archive = shutil.make_archive(
        os.path.join(staging, "shelfwise"), "zip", os.path.dirname(package_dir), os.path.basename(package_dir)
    )
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_FLAG, "true")
