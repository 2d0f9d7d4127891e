"""Cutting a corpus into contiguous shards whose largest is as small as possible.

Equal texts stay together, so groups of equal texts, in the order of a hash, are the units.
The smallest capacity that suffices is found by binary search, checking each guess by
filling shards greedily. The search runs over sums for ranges of hashes; only ranges in
which a cut may fall are split further, so that the driver sees a few thousand sums however
large the corpus is, and the result is still exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filterlens.llm.common import own_name, read, store

SHARDS = 16
FIRST_BITS = 12
MORE_BITS = 8
BUCKETS = 256


@dataclass(frozen=True)
class Range:
    """The groups whose hashes begin with the ``bits`` bits of ``prefix``."""

    prefix: int
    bits: int
    size: int
    first: int
    last: int

    @property
    def whole(self) -> bool:
        """Whether it is a single group."""
        return self.first == self.last


def fill(ranges: list[Range], capacity: int, shards: int, split: bool) -> list[int] | None:
    """Where greedy shards of this capacity end, as indices; None if the shards don't suffice.

    With ``split``, ranges of several groups may be cut anywhere, which no real cut beats.
    """
    ends, room = [], capacity
    for i, r in enumerate(ranges):
        if r.size <= room:
            room -= r.size
        elif split and not r.whole:
            rest = r.size - room
            ends += [i] * (full := -(-rest // capacity))
            room = full * capacity - rest
        elif r.size <= capacity:
            ends.append(i)
            room = capacity - r.size
        else:
            return None
        if len(ends) >= shards:
            return None
    return ends


def least_capacity(ranges: list[Range], shards: int, split: bool) -> int:
    """The smallest capacity with which ``fill`` succeeds, by binary search."""
    low, high = 0, sum(r.size for r in ranges)
    while high - low > 1:
        middle = (low + high) // 2
        if fill(ranges, middle, shards, split) is None:
            low = middle
        else:
            high = middle
    return high


def _ranges(groups: DataFrame, bits: int, within: list[Range]) -> list[Range]:
    chosen = groups
    if within:
        chosen = groups.filter(F.shiftright("key", 64 - within[0].bits).isin([r.prefix for r in within]))
    prefix = F.shiftright("key", 64 - bits) if bits < 64 else F.col("key")
    rows = chosen.groupBy(prefix.alias("prefix")).agg(F.sum("size").alias("size"), F.min("key").alias("first"), F.max("key").alias("last")).collect()
    return [Range(r["prefix"], bits, r["size"], r["first"], r["last"]) for r in rows]


def cut_points(groups: DataFrame, shards: int) -> list[int]:
    """The last ``key`` of every shard but the last one, from rows of ``key`` and ``size``."""
    ranges = sorted(_ranges(groups, FIRST_BITS, []), key=lambda r: r.first)
    while ranges:
        reached, bound = least_capacity(ranges, shards, False), least_capacity(ranges, shards, True)
        if reached == bound:
            break
        splittable = [r for r in ranges if not r.whole]
        opened = [r for r in splittable if r.size > bound]
        if not opened:
            # Real cuts lie between those of whole ranges at the lower bound and those of split ranges at the upper.
            late = fill(ranges, reached, shards, True) or []
            early = fill(ranges, bound, len(ranges) + 1, False) or []
            late += [len(ranges) - 1] * (len(early) - len(late))
            near = {i for a, b in zip(early, late, strict=False) for i in range(max(a - 1, 0), min(max(a, b) + 1, len(ranges)))}
            opened = [ranges[i] for i in sorted(near) if not ranges[i].whole] or splittable
        bits = min(r.bits for r in opened)
        opened = [r for r in opened if r.bits == bits]
        parts = _ranges(groups, min(bits + MORE_BITS, 64), opened)
        ranges = sorted([r for r in ranges if r not in set(opened)] + parts, key=lambda r: r.first)
    ends = fill(ranges, reached, shards, False) if ranges else []
    return [ranges[i - 1].last for i in ends if i > 0]


def text_size(text: Column) -> Column:
    """Bytes of the text in UTF-8 and one for its end; null has none of its own."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def shard_texts(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, the row's place in its shard, counted from 0.

    Equal texts share a shard (null counts as empty), and the largest shard is as small as
    contiguous cuts between groups of equal texts allow. A group larger than the others
    together fills a shard of its own, and shards may stay empty. A taken name gets a
    trailing underscore.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    names = {n: own_name(docs, n) for n in ("shard", "slot", "text_key", "bucket")}
    key, shard, bucket = names["text_key"], names["shard"], names["bucket"]
    keyed = docs.withColumn(key, F.xxhash64(text)).withColumn(bucket, F.pmod(F.xxhash64(F.col(f"`{id_col}`"), F.col(key)), F.lit(BUCKETS)).cast("int"))
    sizes = store(keyed.select(F.col(key).alias("key"), F.col(bucket).alias("bucket"), text_size(F.col(f"`{text_col}`")).alias("size")), "text_sizes")
    cuts = cut_points(sizes, shards)

    def shard_of(key: Column) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<bigint>"), lambda c: key > c))

    counts = sizes.groupBy(shard_of(F.col("key")).alias("in_shard"), F.col("bucket").alias("in_bucket")).count()
    before = Window.partitionBy("in_shard").orderBy("in_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = store(counts.select("in_shard", "in_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")), "shard_offsets")
    placed = keyed.withColumn(shard, shard_of(F.col(key)))
    within = Window.partitionBy(shard, bucket).orderBy(F.col(f"`{id_col}`"), F.col(key))
    numbered = placed.withColumn(names["slot"], F.row_number().over(within).cast("long") - 1)
    joined = numbered.join(offsets, (numbered[shard] == offsets["in_shard"]) & (numbered[bucket] == offsets["in_bucket"]))
    return joined.select(*[numbered[f"`{c}`"] for c in docs.columns], numbered[shard], (numbered[names["slot"]] + F.col("offset")).alias(names["slot"]))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's shard and place in it, with its size and checksum."""
    placed = shard_texts(read(spark, root, "documents").select("doc_id", "text"))
    text = F.coalesce("text", F.lit(""))
    return placed.select("doc_id", text_size(F.col("text")).alias("size"), F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
