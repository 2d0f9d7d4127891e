"""Helpers the corpus operators share: tokenising, row keys, stored intermediates."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filterlens.session import work_dir

KEY_BITS = 1 << 25
LARGE_SHARE = 1000


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs no recomputation of what came before.
    """
    path = f"{work_dir(df.sparkSession, 'llm')}/{name}-{uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def maybe_among(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """The rows whose ``key`` may be among ``keys``, a table of one column of 64-bit hashes.

    No match is lost, and few other rows stay while ``keys`` has far fewer than KEY_BITS
    rows, so a join that follows shuffles little. Every task gets a bit map of the keys,
    which has at most KEY_BITS / 64 rows however many keys there are.
    """

    def slot(k: Column) -> Column:
        return F.pmod(k, F.lit(KEY_BITS))

    held = keys.select(slot(F.col(keys.columns[0])).alias("slot"))
    bit = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    bits = held.groupBy(F.shiftright("slot", 6).alias("bits_at")).agg(F.bit_or(bit).alias("bits"))
    near = rows.join(F.broadcast(bits), F.shiftright(slot(key), 6) == F.col("bits_at"))
    return near.filter(F.getbit("bits", (slot(key) % 64).cast("int")) == 1).drop("bits_at", "bits")


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, row_id: Column) -> tuple[DataFrame, list[str]]:
    """``rows``, each with the row of ``groups`` that has its ``keys``, or nulls without one.

    ``size`` is the column of ``groups`` that counts the rows of a group. Groups with a
    thousandth of all rows or more, of which there can't be more than a thousand, are dealt
    over all partitions by ``row_id``. Also returns the columns by which the result is dealt.
    """
    part, large = own_name(rows, "part_"), own_name(rows, "large_")
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_large = F.col(size) * LARGE_SHARE >= total
    names = groups.filter(is_large).select(*keys, F.lit(True).alias(large))
    own_part = F.when(F.col(large), F.pmod(F.xxhash64(row_id), F.lit(parts))).otherwise(0).cast("int")
    dealt = rows.join(F.broadcast(names), keys, "left").withColumn(part, own_part).drop(large)
    everywhere = F.when(is_large, F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    return dealt.join(groups.withColumn(part, F.explode(everywhere)), [*keys, part], "left"), [*keys, part]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def blank_words(text: Column) -> Column:
    """Words between ASCII white space; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def plain_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x00-/:-@\[-`{-\x7F]+"), "")


def hashed(words: Column) -> Column:
    """A 64-bit hash of every word, in order."""
    return F.transform(words, lambda w: F.xxhash64(w))


def own_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one where ``df`` already has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
