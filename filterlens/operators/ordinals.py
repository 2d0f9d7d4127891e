"""Dense 0-based ids for the first n rows of an ordering, exact at any size.

Small n is a top-k: each partition keeps its best n and one task merges them, which
is how Spark plans ``orderBy().limit()``. Above ``TOP_K_ROWS`` that single merge
would become the bottleneck, so the rows are range-partitioned on the sort key,
numbered inside each partition, and shifted by the counts of the partitions before
them (a table with one row per partition). The numbered frame is checkpointed so
both passes see the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filterlens.operators.lookups import join_lookup

# Largest n taken as a single top-k.
TOP_K_ROWS = 200_000


def first_n_with_ids(df: DataFrame, order: Sequence[Column], n: int, id_col: str = "id") -> DataFrame:
    """The first ``n`` rows by ``order`` (which must be a total order), numbered from 0."""
    if n <= TOP_K_ROWS:
        top = df.orderBy(*order).limit(n)
        return top.withColumn(id_col, (F.row_number().over(Window.orderBy(*order)) - 1).cast("long"))
    return _ranged_ids(df, order, id_col).where(F.col(id_col) < n)


def _ranged_ids(df: DataFrame, order: Sequence[Column], id_col: str) -> DataFrame:
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    local = ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - (F.spark_partition_id().cast("long") * F.lit(1 << 33))
    )
    local = local.checkpoint(eager=True)
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    numbered = join_lookup(local, offsets, "_part")
    return numbered.withColumn(id_col, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_part", "_local", "_offset"
    )
