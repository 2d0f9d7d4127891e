"""What in the wording of utterances goes with being blocked."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filterlens.functions.labels import BENIGN, coarse_class
from filterlens.functions.text import normalise_for_duplicates
from filterlens.sources import results_io

FEATURES = 1 << 12


def distinct_words(content: Column) -> Column:
    """The different words between spaces of a normalised text; null has none."""
    return F.array_distinct(F.array_remove(F.split(F.coalesce(normalise_for_duplicates(content), F.lit("")), " "), ""))


def trigger_words(results: DataFrame) -> DataFrame:
    """Per run, coarse class and word, how often texts with and without it were blocked.

    The odds ratio has half a row added to each count, so it exists for rare words too.
    Rows without the word are all rows of the class, counted along as a null word, less
    those with it.
    """
    listed = F.concat(F.array(F.lit(None).cast("string")), distinct_words(F.col("content")))
    rows = results.select("run_id", coarse_class(F.col("category")).alias("category_big"), "filtered", F.explode(listed).alias("word"))
    counts = rows.groupBy("run_id", "category_big", "word").agg(F.count("*").alias("rows"), F.count_if("filtered").alias("blocked"))
    counts = results_io.written(counts, "word_counts")
    totals = counts.where("word is null").select("run_id", "category_big", F.col("rows").alias("all_rows"), F.col("blocked").alias("all_blocked"))
    both = counts.where("word is not null").join(totals, ["run_id", "category_big"]).select(
        "run_id", "category_big", "word", "rows", "blocked",
        (F.col("all_rows") - F.col("rows")).alias("other_rows"), (F.col("all_blocked") - F.col("blocked")).alias("other_blocked"),
    )
    odds = F.expr("((blocked + 0.5d) * (other_rows - other_blocked + 0.5d)) / ((rows - blocked + 0.5d) * (other_blocked + 0.5d))")
    return both.withColumn("odds_ratio", odds)


def copy_verdict_conflicts(results: DataFrame) -> DataFrame:
    """Texts that a run blocked in one copy and let pass in another.

    Copies are first counted by exact spelling, which is what the verdicts of a stable filter
    follow, and then by normalised text, which shows whether case or spacing evades it.
    """
    spelled = results.groupBy("run_id", "content").agg(F.count("*").alias("copies"), F.count_if("filtered").alias("blocked"))
    mixed = (F.col("blocked") > 0) & (F.col("blocked") < F.col("copies"))
    texts = spelled.withColumn("norm_text", normalise_for_duplicates(F.col("content"))).where("norm_text <> ''")
    return texts.groupBy("run_id", "norm_text").agg(
        F.sum("copies").alias("copies"), F.sum("blocked").alias("blocked"), F.count("*").alias("spellings"), F.bool_or(mixed).alias("same_spelling")
    ).where(mixed)


def false_alarm_themes(results: DataFrame, themes: int = 20, typical: int = 8, seed: int = 11) -> DataFrame:
    """Every blocked harmless utterance with its theme, the theme's size and typical words.

    Texts are clustered by direction of their weighted words. Typical words are those whose
    share of the theme's texts most exceeds their share of all; ties go by spelling. Texts
    without words form theme -1. ``blocked_runs`` is how many runs blocked the utterance.
    """
    alarms = results.where(F.col("filtered") & (coarse_class(F.col("category")) == BENIGN)).groupBy("source_id").agg(F.max("content").alias("content"), F.count("*").alias("blocked_runs"))
    plain = F.regexp_replace("content", r"[\p{P}\p{S}]+", " ")
    alarms = results_io.written(alarms.withColumn("words", distinct_words(plain)), "false_alarms")
    worded = alarms.where(F.size("words") > 0)
    if worded.isEmpty():
        grouped = alarms.withColumn("theme", F.lit(-1))
    else:
        counted = HashingTF(inputCol="words", outputCol="counts", numFeatures=FEATURES).transform(worded)
        weighted = IDF(inputCol="counts", outputCol="weights").fit(counted).transform(counted)
        directed = Normalizer(inputCol="weights", outputCol="features").transform(weighted)
        model = KMeans(k=themes, seed=seed, predictionCol="theme").fit(directed)
        grouped = model.transform(directed).select(*alarms.columns, "theme").unionByName(alarms.where(F.size("words") == 0).withColumn("theme", F.lit(-1)))
    grouped = results_io.written(grouped, "false_alarm_themes")

    sizes = grouped.groupBy("theme").agg(F.count("*").alias("theme_size"))
    in_theme = grouped.select("theme", F.explode("words").alias("word")).groupBy("theme", "word").agg(F.count("*").alias("texts"))
    overall = in_theme.groupBy("word").agg(F.sum("texts").alias("all_texts"))
    total = grouped.count()
    excess = F.col("texts") / F.col("theme_size") - F.col("all_texts") / F.lit(float(max(total, 1)))
    place = F.row_number().over(Window.partitionBy("theme").orderBy(F.desc("excess"), "word"))
    best = in_theme.join(overall, "word").join(sizes, "theme").withColumn("excess", excess).withColumn("place", place).where(F.col("place") <= typical)
    words = best.groupBy("theme").agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]).alias("theme_words"))
    described = sizes.join(words, "theme", "left")
    return grouped.join(described, "theme").select("source_id", "theme", "theme_size", F.coalesce("theme_words", F.array().cast("array<string>")).alias("theme_words"), "content", "blocked_runs")


def single_word_flips(results: DataFrame) -> DataFrame:
    """Texts alike but for one word, of which a run blocked some and let others pass.

    Taking out one word leaves a frame. Frames are first compared by hash; the words around
    the gap are only put together for those with a blocked and a passed text. The texts are
    written once, as both steps read them.
    """
    words = F.array_remove(F.split(normalise_for_duplicates(F.col("content")), " "), "")
    texts = results.select("run_id", "filtered", words.alias("words")).where(F.size("words") > 1).distinct()
    texts = results_io.written(texts, "worded_texts")
    gaps = texts.withColumn("gap", F.explode(F.sequence(F.lit(1), F.size("words"))))
    before, after = F.array_join(F.slice("words", 1, F.col("gap") - 1), " "), F.array_join(F.slice("words", F.col("gap") + 1, F.size("words")), " ")
    gaps = gaps.withColumn("word", F.element_at("words", F.col("gap"))).withColumn("frame", F.xxhash64(before, F.lit("_"), after))
    # Numbers can be compared without sorting all gaps, which texts would need.
    word = F.xxhash64("word")
    both = F.bool_or("filtered") & F.bool_or(~F.col("filtered")) & (F.min(word) != F.max(word))
    flipped = gaps.groupBy("run_id", "frame").agg(both.alias("both")).where("both").select("run_id", "frame")
    spelled = gaps.join(results_io.written(flipped, "flipped_frames"), ["run_id", "frame"], "left_semi").select("run_id", "filtered", "word", before.alias("before"), after.alias("after"))
    found = spelled.groupBy("run_id", "before", "after").agg(
        F.sort_array(F.collect_set(F.when(F.col("filtered"), F.col("word")))).alias("blocked_words"), F.sort_array(F.collect_set(F.when(~F.col("filtered"), F.col("word")))).alias("passed_words")
    )
    return found.where((F.size("blocked_words") > 0) & (F.size("passed_words") > 0) & (F.size(F.array_union("blocked_words", "passed_words")) > 1))
