"""Linking texts that are nearly, but not quite, the same.

Equal texts are compared once. Two texts that are alike share one of the rarest of their
character runs, so texts meet by these only. Those that meet are sifted by size and by a
sketch of their runs before they are compared; neither loses a pair. Where very many texts
share a run they are cut into blocks, and every pair of blocks is a task of its own, which
returns just enough pairs to connect what is alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filterlens.functions.text import normalise_for_duplicates
from filterlens.sources import results_io

WIDTH = 4
COLUMNS = 1 << 13
SLOTS = 1 << 20
# Texts of more runs than this fill a small sketch and get a wide one too.
LONG = 128
ROUNDING = 1e-6


def similarities(sets: list[np.ndarray]) -> np.ndarray:
    """The Jaccard index of every two sets of distinct numbers."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    _, place = np.unique(np.concatenate(sets), return_inverse=True)
    order, owner = np.argsort(place, kind="stable"), np.repeat(np.arange(n), sizes)
    place, owner, common = place[order], owner[order], np.zeros((n, n), np.float32)
    for low in range(0, int(place[-1]) + 1, COLUMNS):
        a, b = np.searchsorted(place, [low, low + COLUMNS])
        part = np.zeros((n, COLUMNS), np.float32)
        part[owner[a:b], place[a:b] - low] = 1
        common += part @ part.T
    return common / (sizes[:, None] + sizes[None, :] - common)


def spanning_pairs(near: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of ``near`` that connect all that its pairs connect, one fewer than the members."""
    unseen, pairs = np.ones(len(near), bool), []
    for first in range(len(near)):
        waiting = [first] if unseen[first] else []
        unseen[first] = False
        while waiting:
            at = waiting.pop()
            found = np.flatnonzero(near[at] & unseen).tolist()
            unseen[found] = False
            pairs += [(at, other) for other in found]
            waiting += found
    return pairs


def _linked(threshold: float):
    def run(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.drop_duplicates("text_id")
        ids, alike = cell["text_id"].to_numpy(), similarities(cell["shingles"].tolist())
        pairs = spanning_pairs(alike >= threshold - ROUNDING)
        return pd.DataFrame([(ids[a], ids[b]) for a, b in pairs], columns=["a", "b"]).astype("int64")

    return run


def _sketch(shingles: np.ndarray, words: int) -> np.ndarray:
    """Bits that each run flips, so sketches differ in no more bits than texts do in runs."""
    sketch = np.zeros(words, np.int64)
    np.bitwise_xor.at(sketch, (shingles >> 26) & (words - 1), np.int64(1) << ((shingles >> 20) & 63))
    return sketch


def rare_runs(texts: DataFrame, threshold: float) -> DataFrame:
    """One row per text and run by which it must meet every text that is like it.

    Runs are ordered by how often their hash slot occurs. Any order that is the same for all
    texts finds every pair; this one keeps the meetings small.
    """
    slot = F.pmod("shingle", F.lit(SLOTS)).alias("slot")
    counts = texts.select(F.explode("shingles").alias("shingle")).groupBy(slot).agg(F.count("*").alias("n")).toArrow()
    often = np.zeros(SLOTS, np.int64)
    often[counts["slot"].to_numpy()] = counts["n"].to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(often)

    def runs(shingles: np.ndarray) -> np.ndarray:
        order = np.lexsort((shingles, shared.value[shingles & (SLOTS - 1)]))
        return shingles[order[: len(shingles) - int(np.ceil(threshold * len(shingles) - ROUNDING)) + 1]]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = batch["shingles"].tolist()
            short = np.array([_sketch(s, 2) for s in sets], np.int64).reshape(-1, 2)
            wide = [_sketch(s, 16) if len(s) > LONG else None for s in sets]
            yield pd.DataFrame({"text_id": batch["text_id"], "size": [len(s) for s in sets], "low": short[:, 0], "high": short[:, 1], "wide": wide, "runs": [runs(s) for s in sets]})

    rare = texts.mapInPandas(run, "text_id long, size int, low long, high long, wide array<long>, runs array<long>")
    return rare.select("text_id", "size", "low", "high", "wide", F.explode("runs").alias("bucket"))


def near_duplicate_texts(utterances: DataFrame, threshold: float = 0.8, block: int = 256, large: int = 1024) -> DataFrame:
    """Pairs of utterances whose normalised texts differ but share most 4-character runs.

    Not every pair of a very large family is listed, but its members are connected by the
    pairs, and every utterance with a near copy is in one. Texts below four characters are
    one run. More than ``large`` texts that share a run are compared in blocks.
    """
    named = utterances.select("source_id", normalise_for_duplicates(F.col("text")).alias("text")).where("text <> ''")
    distinct = named.groupBy("text").agg(F.min("source_id").alias("text_id"))
    starts = F.sequence(F.lit(1), F.greatest(F.length("text") - WIDTH + 1, F.lit(1)))
    shingles = F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.substring("text", i, WIDTH))))
    texts = results_io.written(distinct.select("text_id", shingles.alias("shingles")), "shingles")
    bucketed = results_io.written(rare_runs(texts, threshold), "rare_runs")
    members = (F.count("*").alias("n"), F.bit_xor(F.xxhash64("text_id")).alias("x"), F.sum(F.xxhash64("text_id") % (1 << 30)).alias("y"))
    buckets = results_io.written(bucketed.groupBy("bucket").agg(*members).where("n > 1"), "buckets")

    small = bucketed.join(buckets.where(F.col("n") <= large).select("bucket"), "bucket")
    one, other = small.alias("one"), small.alias("other")
    sizes = F.col("one.size") + F.col("other.size")
    differing = F.expr("bit_count(one.low ^ other.low) + bit_count(one.high ^ other.high)")
    widely = F.expr("coalesce(aggregate(zip_with(one.wide, other.wide, (x, y) -> bit_count(x ^ y)), 0, (all, n) -> all + n), 0)")
    # A Jaccard index of t leaves at most (1 - t) / (1 + t) of both sizes to runs that only one has.
    most = sizes * ((1 - threshold) / (1 + threshold)) + 0.01
    possible = (F.col("one.text_id") < F.col("other.text_id")) & (F.abs(F.col("one.size") - F.col("other.size")) <= most) & (differing <= most) & (widely <= most)
    met = one.join(other, (F.col("one.bucket") == F.col("other.bucket")) & possible).select(F.col("one.text_id").alias("a"), F.col("other.text_id").alias("b"))

    # Large buckets with the same members are compared once.
    crowded = buckets.where(F.col("n") > large).groupBy("n", "x", "y").agg(F.min("bucket").alias("bucket"))
    blocks = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("text_id", F.lit(1)), blocks).cast("int")
    cells = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(F.least(own, other).alias("cell_a"), F.greatest(own, other).alias("cell_b")))
    placed = bucketed.join(crowded.select("bucket", "n"), "bucket").select("text_id", "bucket", F.inline(cells))
    linked = placed.join(texts, "text_id").groupBy("bucket", "cell_a", "cell_b").applyInPandas(_linked(threshold), "a long, b long")

    met = results_io.written(met.unionByName(linked.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))).distinct(), "met_texts")
    sets = [texts.select(F.col("text_id").alias(c), F.col("shingles").alias(f"of_{c}")) for c in "ab"]
    common = F.size(F.array_intersect("of_a", "of_b"))
    jaccard = (common / (F.size("of_a") + F.size("of_b") - common)).cast("float").cast("double")
    compared = met.join(sets[0], "a").join(sets[1], "b").select("a", "b", jaccard.alias("jaccard"))
    pairs = results_io.written(compared.where(F.col("jaccard") >= threshold - ROUNDING), "near_texts")

    # Further copies of a text are paired with one that is like it.
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "jaccard"))
    partners = both.groupBy(F.col("a").alias("text_id")).agg(F.min(F.struct("b", "jaccard")).alias("partner"))
    copies = named.join(distinct, "text").where("source_id <> text_id").select("source_id", "text_id").join(partners, "text_id")
    every = pairs.unionByName(copies.select(F.col("source_id").alias("a"), "partner.*"))
    return every.select(F.least("a", "b").alias("source_id_a"), F.greatest("a", "b").alias("source_id_b"), "jaccard")
