"""Whitening of embedding vectors: directions without correlation, each of variance one.

Entries are rounded down to whole steps, so equal vectors can be told exactly. Every
distinct vector is stored once with the number of its copies; the covariance is summed
over these, as weighted matrix products of centred blocks, and each is whitened once.
Only sums whose size depends on the number of dimensions reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filterlens.llm.common import join_groups, read, store

STEPS = 256
COMPONENTS = 4
MOST_DIGITS = 10**38


def _matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.values.to_numpy(zero_copy_only=False)[lists.offsets[0].as_py() : lists.offsets[-1].as_py()].reshape(len(lists), -1)


def _products(centre: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, products = np.zeros(len(centre)), np.zeros((len(centre), len(centre)))
        for batch in batches:
            if len(batch):
                off, weight = _matrix(batch.column(0)) - centre, batch.column(1).to_numpy()[:, None]
                sums += (weight * off).sum(axis=0)
                products += off.T @ (weight * off)
        yield pa.RecordBatch.from_arrays([pa.array([np.concatenate([sums, products.ravel()])])], ["sums"])

    return run


def covariance(vectors: DataFrame, centre: np.ndarray, total: int) -> np.ndarray:
    """The covariance of ``vectors`` (a vector and its weight), which lie around ``centre``."""
    parts = vectors.mapInArrow(_products(centre), "sums array<double>").select(F.posexplode("sums"))
    rows = parts.groupBy("pos").agg(F.sum("col").alias("total")).toPandas().sort_values("pos")
    d, sums = len(centre), rows["total"].to_numpy() / total
    return sums[d:].reshape(d, d) - np.outer(sums[:d], sums[:d])


def _whitened(total: int, sums: list[int], axes: np.ndarray, scales: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    centre = np.array([s / total for s in sums])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"))
            most = total * max(int(x.max(initial=0)), -int(x.min(initial=0))) + max(map(abs, sums))
            exact = np.int64 if len(sums) * most**2 < 2**63 else object
            off = x.astype(exact) * total - np.array(sums, exact)
            squares = (off * off).sum(axis=1)
            deviation = pa.array([Decimal(int(s)) if s < MOST_DIGITS else None for s in squares], pa.decimal128(38))
            values = (x - centre) @ axes / scales
            ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(scales))
            whitened = pa.ListArray.from_arrays(ends, pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("x"), batch.column("copies"), batch.column("weight"), deviation, whitened], ["x", "copies", "weight", "deviation", "whitened"])

    return run


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS, steps: int = STEPS, weigh_copies: bool = False) -> DataFrame:
    """One row per vector and component, strongest first: the id and the whitened value.

    Entries become whole numbers of 1/``steps``. The fit counts each distinct vector once,
    or with ``weigh_copies`` as often as it occurs. ``n`` is the sum of the weights,
    ``deviation`` the exact sum of (n * entry - sum of that dimension) squared (null past 38
    digits), ``explained`` the component's share of the variance and ``identity_error`` how
    far the covariance of the whitened values is from the identity.

    Vectors that are null, empty or hold a null or non-finite entry are left out, and so are
    those of another length than most have, as they share no space. Components without any
    variance are left out too. Repeated rows stay; null ids and other columns don't matter.
    """
    entry = F.transform(F.col(f"`{vector_col}`"), lambda c: c.cast("double"))
    finite = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    x = F.transform(entry, lambda c: F.floor(c * steps).cast("long"))
    rows = vectors.filter(finite & (F.size(entry) > 0)).select(F.col(f"`{id_col}`").alias("id"), x.alias("x"))
    weight = F.col("copies") if weigh_copies else F.lit(1)
    distinct = store(rows.groupBy("x").agg(F.count("*").alias("copies")).withColumn("weight", weight.cast("long")), "distinct_vectors")

    lengths = distinct.groupBy(F.size("x").alias("d")).agg(F.sum("copies").alias("rows")).orderBy(F.desc("rows"), F.desc("d")).first()
    if lengths is None:
        id_type = rows.schema["id"].dataType.simpleString()
        return vectors.sparkSession.createDataFrame([], f"`{id_col}` {id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    distinct = distinct.filter(F.size("x") == lengths["d"])
    terms = distinct.select("weight", F.posexplode("x")).groupBy("pos").agg(F.sum("weight").alias("n"), F.sum(F.col("col").cast("decimal(19,0)") * F.col("weight")).alias("sum"))
    totals = sorted(terms.collect(), key=lambda r: r["pos"])
    n, sums = totals[0]["n"], [int(r["sum"]) for r in totals]

    values, axes = np.linalg.eigh(covariance(distinct.select("x", "weight"), np.array([s / n for s in sums]), n))
    strongest = [i for i in np.argsort(-values)[:components] if values[i] > values.max() * len(values) * np.finfo(float).eps]
    scales, share = np.sqrt(values[strongest]), values[strongest] / values.sum()
    done = distinct.mapInArrow(_whitened(n, sums, axes[:, strongest], scales), "x array<long>, copies long, weight long, deviation decimal(38,0), whitened array<double>")
    done = store(done, "whitened_vectors")
    error = np.abs(covariance(done.select("whitened", "weight"), np.zeros(len(scales)), n) - np.eye(len(scales))).max(initial=0)

    joined, _ = join_groups(rows.filter(F.size("x") == lengths["d"]), done, ["x"], "copies", F.col("id"))
    listed = joined.select(F.col("id").alias(id_col), "deviation", F.posexplode("whitened").alias("at", "whitened"))
    explained = F.element_at(F.array(*[F.lit(float(s)) for s in share]).cast("array<double>"), F.col("at") + 1)
    return listed.select(f"`{id_col}`", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(float(error)).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The four strongest whitened components of every embedding; a deviation past 64 bits is null."""
    return whiten(read(spark, root, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation as bigint)"))
