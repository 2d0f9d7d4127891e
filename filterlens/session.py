"""Session settings and the shared folder where jobs write tables and checkpoints.

Jobs that write (results, reports, quarantines, stream checkpoints) default to a
folder under the cluster's shared checkpoint location, ``spark.checkpoint.dir``, so
every executor sees it and a lost executor loses nothing. Nothing is ever written
to a machine-local temporary folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; an error when none is configured."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        raise RuntimeError(
            f"no shared folder configured: set {CHECKPOINT_KEY} (or call setCheckpointDir) "
            "to a location every executor can reach, or pass an output path explicitly"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder for one job's written tables, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/filterlens/{name}"


def builder(app_name: str = "filterlens", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the settings the jobs are written for.

    Adaptive execution coalesces small shuffles and splits skewed partitions; the
    session time zone is UTC so hours and timestamps mean the same everywhere.
    Input splits are capped at 64 MB because the call log's compressed JSON bodies
    grow several-fold once decoded, and the per-file open cost is 1 MB so that even
    a small table is spread over every core instead of packed into a few tasks.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    return (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.files.maxPartitionBytes", str(64 * 1024 * 1024))
        .config("spark.sql.files.openCostInBytes", str(1024 * 1024))
        .config("spark.speculation", "false")
        .config("spark.ui.enabled", "false")
    )
