"""Running totals over ordered groups of any size.

A window over a whole group puts all of its rows into one task. Here the rows are sorted
into even ranges over all tasks, each range is summed by itself, and the totals of the
ranges before it (one row per range and group) are added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filterlens.sources import results_io


def running_totals(rows: DataFrame, group: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """``rows`` with ``<value>_so_far``, this row included, and ``<value>_total`` per group.

    ``order`` must tell the rows of a group apart. Columns of ``group`` must not be null.
    """
    ranged = rows.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id())
    # Range limits come from a sample, so the ranges are fixed by writing them.
    placed = results_io.written(ranged, "running_totals")
    parts = placed.groupBy(*group, "_range").agg(*[F.sum(v).alias(f"_{v}") for v in values])
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    offsets = parts.select(
        *group, "_range",
        *[F.coalesce(F.sum(f"_{v}").over(before), F.lit(0)).alias(f"_{v}_before") for v in values],
        *[F.sum(f"_{v}").over(whole).alias(f"{v}_total") for v in values],
    )
    inside = Window.partitionBy(*group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return placed.join(offsets, [*group, "_range"]).select(
        *rows.columns,
        *[(F.col(f"_{v}_before") + F.sum(v).over(inside)).alias(f"{v}_so_far") for v in values],
        *[f"{v}_total" for v in values],
    )
