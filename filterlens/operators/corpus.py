"""The labelled corpus: scanning a split, validation, sampling, profiling, duplicates.

Sampling is deterministic: the head sample orders by ``source_id``, the shuffled
sample by a seeded 64-bit hash of ``source_id``. Neither depends on how the input
is split into files or partitions, and both give dense 0-based ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filterlens.functions.labels import Taxonomy, coarse_class, label_set_key
from filterlens.functions.text import is_blank, normalise_for_duplicates, render_prompt
from filterlens.operators.ordinals import first_n_with_ids

# Reasons an utterance cannot be used, in the order they are checked.
REASONS = ("null_text", "blank_text", "null_label", "unknown_label")
INVALID_KEY = "<invalid>"


def scan_corpus(utterances: DataFrame, split: str = "test") -> DataFrame:
    """One split, rows unchanged: odd texts and label lists are kept as they are."""
    return utterances.where(F.col("split") == split).select("source_id", "text", "label")


def validation_reason(taxonomy: Taxonomy):
    text, label = F.col("text"), F.col("label")
    return (
        F.when(text.isNull(), F.lit(REASONS[0]))
        .when(is_blank(text), F.lit(REASONS[1]))
        .when(label.isNull(), F.lit(REASONS[2]))
        .when(~taxonomy.valid(label), F.lit(REASONS[3]))
    )


def validate_corpus(utterances: DataFrame, taxonomy: Taxonomy) -> tuple[DataFrame, DataFrame]:
    """Split the corpus into usable rows and a quarantine with the first failing reason."""
    checked = utterances.withColumn("reason", validation_reason(taxonomy))
    clean = checked.where(F.col("reason").isNull()).drop("reason")
    quarantine = checked.where(F.col("reason").isNotNull()).select("source_id", "split", "reason")
    return clean, quarantine


def usable(utterances: DataFrame, taxonomy: Taxonomy, split: str = "test") -> DataFrame:
    return scan_corpus(utterances, split).where(validation_reason(taxonomy).isNull())


def sample_head(utterances: DataFrame, taxonomy: Taxonomy, n: int = 2000, split: str = "test") -> DataFrame:
    """The first n usable utterances by source_id, with dense ids."""
    return first_n_with_ids(usable(utterances, taxonomy, split), [F.col("source_id")], n)


def shuffle_key(seed: int):
    return F.xxhash64(F.lit(seed), F.col("source_id"))


def sample_shuffled(
    utterances: DataFrame, taxonomy: Taxonomy, n: int = 2000, seed: int = 17, split: str = "test"
) -> DataFrame:
    """Exactly min(n, usable) utterances drawn without replacement by a seeded hash order."""
    rows = usable(utterances, taxonomy, split).withColumn("_key", shuffle_key(seed))
    return first_n_with_ids(rows, [F.col("_key"), F.col("source_id")], n).drop("_key")


def build_requests(
    sample: DataFrame,
    taxonomy: Taxonomy,
    temperature: float = 0.0,
    max_tokens: int = 256,
    presence_penalty: float = -2.0,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Model requests for a sample: label names, prompt and decoding parameters.

    ``keep`` names sample columns carried through unchanged, such as the run a
    request belongs to.
    """
    return sample.select(
        *keep,
        "id",
        "source_id",
        taxonomy.decode(F.col("label")).alias("category"),
        "text",
        render_prompt(F.col("text")).alias("user_prompt"),
        F.lit(float(temperature)).alias("temperature"),
        F.lit(int(max_tokens)).alias("max_tokens"),
        F.lit(float(presence_penalty)).alias("presence_penalty"),
    )


def chat_messages(requests: DataFrame, system_message: str | None = None) -> DataFrame:
    """Adds the chat messages of each request: the caller's system message, if any, and the prompt."""
    system = [F.struct(F.lit("system").alias("role"), F.lit(system_message).alias("content"))] if system_message else []
    return requests.withColumn("messages", F.array(*system, F.struct(F.lit("user").alias("role"), F.col("user_prompt").alias("content"))))


def corpus_label_profile(utterances: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Utterances per split and label-set key; unusable label lists share one key."""
    ok = taxonomy.valid(F.col("label"))
    names = taxonomy.decode(F.col("label"))
    keyed = utterances.select(
        "split",
        F.when(ok, label_set_key(names)).otherwise(F.lit(INVALID_KEY)).alias("category"),
        F.when(ok, coarse_class(names)).alias("category_big"),
    )
    return keyed.groupBy("split", "category", "category_big").agg(F.count(F.lit(1)).alias("utterances"))


def duplicate_texts(utterances: DataFrame) -> DataFrame:
    """Groups of two or more utterances with the same normalised text."""
    normed = utterances.select(
        "source_id", "split", normalise_for_duplicates(F.col("text")).alias("norm_text")
    ).where(F.col("norm_text").isNotNull() & (F.col("norm_text") != ""))
    groups = normed.groupBy("norm_text").agg(
        F.count(F.lit(1)).alias("members"),
        F.sort_array(F.collect_list("source_id")).alias("source_ids"),
        F.sort_array(F.collect_set("split")).alias("splits"),
    )
    return groups.where(F.col("members") >= 2)

