"""Finding copies of texts, and the one of each group to keep.

Texts are grouped by a 128-bit hash of their content, so that only hashes are shuffled. The
contents behind a repeated hash are then compared byte for byte: should different ones
share a hash, they form groups of their own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filterlens.llm.common import join_groups, maybe_among, own_name, read, store


def without_spaces(text: Column) -> Column:
    """The text without ASCII white space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", content: Callable[[Column], Column] = without_spaces, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """``docs`` with ``keep_id``, ``group_size`` and ``kept``, which is true for one row of each group.

    Rows are copies if their texts have the same ``content``; a null text counts as empty,
    and empty texts are copies of each other. The longest text of a group is kept, of
    equally long ones that with the smallest id; a null id is larger than any other. Of rows
    that repeat in id and length too, one is kept. ``docs`` keeps its rows and columns; an
    added column whose name is taken gets a trailing underscore.
    """
    text, row_id = F.coalesce(F.col(f"`{text_col}`"), F.lit("")), F.col(f"`{id_col}`")
    same, key, order, hit = (own_name(docs, n) for n in ("same_", "key_", "order_", "hit_"))
    keyed = docs.withColumn(same, content(text)).withColumn(key, content_hash(F.col(same)))
    keyed = keyed.withColumn(order, F.struct((-F.length(text)).alias("shorter"), row_id.isNull().alias("none"), row_id.alias("id")))
    size, first = own_name(docs, "n_"), own_name(docs, "first_")
    summary = (F.count("*").alias(size), F.min(order).alias(first))

    repeated = store(keyed.groupBy(key).agg(*summary).filter(F.col(size) > 1), "repeated_hashes")
    contents = maybe_among(keyed.select(key, same), F.xxhash64(key), repeated.select(F.xxhash64(key))).distinct()
    collided = store(contents.groupBy(key).count().filter("count > 1").select(key), "collided_hashes")

    groups = repeated.join(collided, key, "left_anti").withColumn(same, F.lit(""))
    apart = keyed.join(collided, key, "left_semi").groupBy(key, same).agg(*summary)
    groups = store(groups.unionByName(apart), "copied_texts")
    told_apart = keyed.join(collided.withColumn(hit, F.lit(True)), key, "left").withColumn(same, F.when(F.col(hit), F.col(same)).otherwise(""))
    joined, dealt = join_groups(told_apart, groups, [key, same], size, row_id)

    place = F.row_number().over(Window.partitionBy(*dealt).orderBy(order))
    kept = F.col(first).isNull() | ((F.col(order) == F.col(first)) & (place == 1))
    return joined.select(
        *[F.col(f"`{c}`") for c in docs.columns],
        F.when(F.col(first).isNull(), row_id).otherwise(F.col(first)["id"]).alias(own_name(docs, "keep_id")),
        F.coalesce(size, F.lit(1)).cast("long").alias(own_name(docs, "group_size")),
        kept.alias(own_name(docs, "kept")),
    )


def copied_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of copies, with a digest of what they have in common."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    digest = F.sha2(without_spaces(F.coalesce("text", F.lit(""))), 256)
    return mark_copies(docs.withColumn("text_sha256", digest)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
