"""Similarity join of documents on the Jaccard index of their word n-grams.

Texts are reduced to sets of hashed n-grams and MinHash signatures. Signatures are cut
into bands; texts that agree in a whole band share a bucket and are compared on their
full n-gram sets. The numbers of bands and rows follow from the recall asked for.

Equal texts are one node of the join, so a text copied a million times costs as much as
one. Buckets with the same members are compared once. A large bucket is cut into blocks
and every pair of blocks is a task of its own, which returns a count of links and a
component root per text, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filterlens.llm.common import blank_words, hashed, own_name, read, store
from filterlens.llm.lexicon import slices

WIDTH = 5
SIMILARITY = 0.8
RECALL = 0.999
ROWS = 5
BLOCK = 256
MIX = 0x9E3779B97F4A7C15


def bands_for(similarity: float, recall: float, rows: int = ROWS) -> int:
    """The fewest bands of ``rows`` values that find a pair of this similarity with at least this recall."""
    return int(np.ceil(np.log1p(-recall) / np.log1p(-(similarity**rows))))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def ngram_hashes(words: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of texts laid end to end, and where each text's n-grams start.

    ``starts`` has one entry more than there are texts. A text with fewer words than
    ``width``, but not none, is one n-gram.
    """
    lengths = np.diff(starts)
    counts = np.where(lengths == 0, 0, np.maximum(lengths - width + 1, 1))
    offsets = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(lengths)), counts)
    first = starts[:-1][owner] + np.arange(offsets[-1]) - offsets[:-1][owner]
    size = np.minimum(lengths, width)[owner]
    words = words.view(np.uint64)
    total = size.astype(np.uint64)
    for k in range(width):
        inside = k < size
        word = words[np.where(inside, first + k, first)]
        total = np.where(inside, _mixed(total * np.uint64(MIX) + word), total)
    return total, offsets


def band_keys(grams: np.ndarray, offsets: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One key per text and band; every text must have an n-gram."""
    multipliers = np.random.default_rng(7).integers(1, 2**63, bands * rows, dtype=np.uint64) | np.uint64(1)
    keys = np.zeros((len(offsets) - 1, bands), np.uint64)
    for k, m in enumerate(multipliers):
        least = np.minimum.reduceat(grams * m, offsets[:-1])
        keys[:, k // rows] = _mixed(keys[:, k // rows] * np.uint64(MIX) + least + np.uint64(k // rows + 1))
    return keys.view(np.int64)


def _signatures(width: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("words")
            starts = words.offsets.to_numpy()
            flat = words.values.to_numpy(zero_copy_only=False)
            for a, b in slices(starts):
                grams, offsets = ngram_hashes(flat, starts[a : b + 1], width)
                keys = band_keys(grams, offsets, bands, rows)
                ends = pa.array(np.arange(b - a + 1, dtype=np.int32) * bands)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("text_key")[a:b], batch.column("id")[a:b], pa.ListArray.from_arrays(ends, pa.array(keys.ravel()))],
                    ["text_key", "id", "keys"],
                )

    return run


def _links(width: int, similarity: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.drop_duplicates("text_key").sort_values("text_key")
        texts, block = pdf["text_key"].to_numpy(), pdf["block"].to_numpy()
        words = [np.asarray(w, np.int64) for w in pdf["words"]]
        grams, offsets = ngram_hashes(np.concatenate(words), np.concatenate([[0], np.cumsum([len(w) for w in words])]), width)
        sets = [np.unique(grams[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        sizes, n = np.array([len(s) for s in sets]), len(sets)
        _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner, shared = np.repeat(np.arange(n), sizes), count[place] > 1
        owner, place = owner[shared], (np.cumsum(count > 1) - 1)[place[shared]]
        order = np.argsort(place, kind="stable")
        owner, place = owner[order], place[order]
        common = np.zeros((n, n), np.float32)
        step = 1 << 13
        for low in range(0, int(place[-1]) + 1 if len(place) else 0, step):
            a, b = np.searchsorted(place, [low, low + step])
            part = np.zeros((n, step), np.float32)
            part[owner[a:b], place[a:b] - low] = 1
            common += part @ part.T
        near = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-3
        np.fill_diagonal(near, False)
        if pdf["cell_a"].iat[0] != pdf["cell_b"].iat[0]:
            near &= block[:, None] != block[None, :]
        root = np.arange(n)
        while True:
            least = np.minimum(root, np.where(near, root[None, :], n).min(axis=1))
            if (least == root).all():
                break
            root = least
        # A pair that meets in several buckets counts in the first of them.
        links, unit = np.zeros(n, np.int64), pdf["unit"].iat[0]
        units = np.full((n, max(map(len, pdf["units"]))), np.iinfo(np.int64).max)
        for k, u in enumerate(pdf["units"]):
            units[k, : len(u)] = u
        left, right = np.nonzero(np.triu(near))
        for at in range(0, len(left), 4096):
            a, b = left[at : at + 4096], right[at : at + 4096]
            both = (units[a][:, :, None] == units[b][:, None, :]).any(axis=2)
            owned = np.where(both, units[a], np.iinfo(np.int64).max).min(axis=1) == unit
            np.add.at(links, a[owned], 1)
            np.add.at(links, b[owned], 1)
        return pd.DataFrame({"text_key": texts, "root": texts[root], "links": links})

    return run


def components(edges: DataFrame) -> DataFrame:
    """The smallest node of every node's connected component, from edges ``a``, ``b``.

    Each round takes the least label among the neighbours and then follows labels of
    labels, so the rounds grow with the logarithm of a component's width.
    """
    both = store(edges.union(edges.select("b", "a")).toDF("a", "b").distinct(), "edges")
    labels = store(both.groupBy("a").agg(F.min(F.least("a", "b")).alias("root")), "labels")
    while True:
        near = both.join(labels.toDF("b", "near"), "b").groupBy("a").agg(F.min("near").alias("near"))
        least = labels.join(near, "a").select("a", F.least("root", "near").alias("next"), "root")
        jump = labels.toDF("next", "far")
        moved = store(least.join(jump, "next").select("a", F.least("next", "far").alias("root"), (F.least("next", "far") < F.col("root")).alias("moved")), "labels")
        labels = moved.select("a", "root")
        if moved.filter("moved").isEmpty():
            return labels


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH, similarity: float = SIMILARITY, recall: float = RECALL, rows: int = ROWS, block: int = BLOCK) -> DataFrame:
    """Every row of ``docs`` with its class of near copies.

    Adds ``class_id`` (the smallest id in the class), ``links`` (how many different
    texts are at least ``similarity`` alike to this one) and ``kept`` (true for one row
    of each class). Two texts are in one class if a chain of links joins them.

    Words are split at white space and compared as they are. A text of fewer words than
    ``width`` is one n-gram. Rows without words (null, empty or blank text) are alike to
    nothing, not even to each other, and are all kept. Of rows that repeat in id and text
    one is kept. A null id is larger than any other. Columns of ``docs`` stay as they
    are; an added column whose name is taken gets a trailing underscore.
    """
    bands = bands_for(similarity, recall, rows)
    text = F.col(f"`{text_col}`")
    has_words = F.coalesce(text, F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    slim = docs.select(F.xxhash64(text).alias("text_key"), F.col(f"`{id_col}`").alias("id"), text.alias("text")).filter(has_words)
    id_type = slim.schema["id"].dataType.simpleString()
    signed = slim.select("text_key", "id", hashed(blank_words(F.col("text"))).alias("words")).mapInArrow(_signatures(width, bands, rows), f"text_key long, id {id_type}, keys array<long>")
    distinct = store(signed.groupBy("text_key").agg(F.min("id").alias("id"), F.first("keys").alias("keys")), "signatures")

    bucket = distinct.select("text_key", F.explode("keys").alias("key"))
    sizes = bucket.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor("text_key").alias("x"), F.bit_xor(F.xxhash64("text_key")).alias("y")).filter("n > 1")
    units = sizes.groupBy("n", "x", "y").agg(F.min("key").alias("key"))
    members = bucket.join(units.select("key", "n"), "key")
    blocks = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("text_key", F.lit(1)), blocks).cast("int")
    cells = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(F.col("key").alias("unit"), F.least(own, other).alias("cell_a"), F.greatest(own, other).alias("cell_b"), own.alias("block")))
    listed = store(members.groupBy("text_key").agg(F.flatten(F.collect_list(cells)).alias("cells"), F.collect_list("key").alias("units")), "members")

    chosen = listed.join(distinct.select("text_key", "id"), "text_key")
    texts = slim.join(chosen, (slim["text_key"] == chosen["text_key"]) & slim["id"].eqNullSafe(chosen["id"])).select(slim["text_key"], "text", "cells", "units")
    compared = (
        texts.select("text_key", "units", hashed(blank_words(F.col("text"))).alias("words"), F.explode("cells").alias("cell"))
        .select("text_key", "units", "words", "cell.*")
        .groupBy("unit", "cell_a", "cell_b")
        .applyInPandas(_links(width, similarity), "text_key long, root long, links long")
    )
    compared = store(compared.filter("links > 0 or root != text_key"), "links")
    roots = components(compared.filter("root != text_key").select(F.col("text_key").alias("a"), F.col("root").alias("b")))
    linked = compared.groupBy("text_key").agg(F.sum("links").alias("links")).join(roots.withColumnRenamed("a", "text_key"), "text_key", "full")

    order = F.struct(F.col("id").isNull().alias("none"), F.col("id").alias("id"), F.col("text_key").alias("text_key"))
    classes = distinct.join(linked, "text_key", "left").select("text_key", order.alias("first"), F.coalesce("root", "text_key").alias("root"), F.coalesce("links", F.lit(0)).alias("links"))
    least = classes.groupBy("root").agg(F.min("first").alias("first"))
    classes = classes.drop("first").join(least, "root").select(F.col("text_key").alias("key_"), F.col("first").alias("first_"), F.col("links").alias("links_"))

    class_id, links, kept = (own_name(docs, n) for n in ("class_id", "links", "kept"))
    row_id = F.col(f"`{id_col}`")
    key = F.when(has_words, F.xxhash64(text))
    marked = docs.withColumn(own_name(docs, "row_key"), key)
    key = marked.columns[-1]
    out = marked.join(classes, marked[key] == classes["key_"], "left")
    first = row_id.eqNullSafe(F.col("first_.id")) & (F.col("key_") == F.col("first_.text_key"))
    if not slim.groupBy("text_key", "id").count().filter("count > 1").isEmpty():
        same_row = Window.partitionBy(row_id, marked[key]).orderBy(F.col("key_"))
        first = first & (F.row_number().over(same_row) == 1)
    first = F.col("key_").isNull() | first
    return out.select(*[marked[c] for c in docs.columns], F.when(F.col("key_").isNull(), row_id).otherwise(F.col("first_.id")).alias(class_id), F.coalesce("links_", F.lit(0)).cast("long").alias(links), first.alias(kept))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's class of near copies and its number of similar texts."""
    return similar_texts(read(spark, root, "documents").select("doc_id", "text")).select("doc_id", "class_id", "links", "kept")
