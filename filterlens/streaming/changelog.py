"""An append-only change log with a latest-value view, for streaming upserts.

Each micro-batch writes the new values of the keys it changed into its own
``batch_id=<n>`` partition; rewriting that partition on a retried batch makes the
write idempotent. Readers take, per key, the row of the highest batch. No file is
ever rewritten in place, so a stream and its readers never race, and an upsert costs
the size of the batch, not of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filterlens.sources import results_io


# Folder-level copy of a grouping column (such as the run), so readers can skip folders.
GROUP_PART = "_group"


def append_batch(changes: DataFrame, path: str, batch_id: int, group: str | None = None, order: str | None = None) -> None:
    """Write one batch's changes; with ``group``, one folder per value of that column too; with ``order``, files sorted by it."""
    changes = changes.withColumn("batch_id", F.lit(batch_id).cast("long"))
    if order is not None:
        changes = changes.sortWithinPartitions("batch_id", order)
    if group is None:
        results_io.overwrite_partitions(changes, path, ["batch_id"])
    else:
        results_io.overwrite_partitions(changes.withColumn(GROUP_PART, F.col(group)), path, [GROUP_PART, "batch_id"])


def spans(values: Sequence[int], most: int = 16) -> list[tuple[int, int]]:
    """At most ``most`` ranges that hold all ``values``, parted at their widest gaps."""
    values = sorted(values)
    widest = sorted(range(1, len(values)), key=lambda i: values[i - 1] - values[i])[: most - 1]
    edges = [0, *sorted(widest), len(values)]
    return [(values[a], values[b - 1]) for a, b in zip(edges, edges[1:]) if a < b]


def latest(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    groups: Sequence | None = None,
) -> DataFrame:
    """The current value of every key: its row from the most recent batch.

    ``columns`` limits the values carried: the newest row is picked with ``max_by``
    over a struct, whose fields the optimizer cannot prune, so a caller that needs a
    few columns names them instead of shuffling whole rows. ``groups`` reads only the
    folders of those group values (for a log written with ``group``).
    """
    if groups is None:
        log = spark.read.parquet(path)
    else:
        # List only the asked groups' folders, not every folder of the log.
        root = path.rstrip("/")
        folders = [f"{root}/{GROUP_PART}={g}" for g in groups]
        folders = [f for f in folders if results_io.path_exists(spark, f)]
        if not folders:
            return spark.read.parquet(path).limit(0).select(*keys, *(columns or []))
        log = spark.read.option("basePath", root).parquet(*folders)
    skip = {*keys, "batch_id", GROUP_PART}
    values = [c for c in (columns or log.columns) if c not in skip]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return newest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def exists(spark: SparkSession, path: str) -> bool:
    return results_io.path_exists(spark, path)
