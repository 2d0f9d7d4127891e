"""Whether runs can be compared: what they sampled, and their rates on a common mix of labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filterlens.functions.formatting import ratio
from filterlens.functions.labels import Taxonomy, coarse_class, label_set_key
from filterlens.operators import corpus
from filterlens.operators.lookups import join_lookup
from filterlens.operators.running import running_totals


def audit_runs(call_log: DataFrame, runs: DataFrame, utterances: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """How each run's requests differ from the sample its settings call for.

    A run that isn't random takes its split from the start, so the usable utterances up to
    its last one should all be there. Their number is read off a running count over the
    corpus, into which the runs' last utterances are sorted.
    """
    usable = corpus.validation_reason(taxonomy).isNull()
    known = utterances.select("source_id", "split", usable.alias("usable"))
    settings = runs.select("run_id", "corpus_split", (F.col("is_debug") | ~F.col("is_random")).alias("in_order"))
    requests = call_log.select("run_id", "source_id").distinct().join(known, "source_id", "left")
    placed = join_lookup(requests, settings, "run_id", "left")
    own_split = F.col("split") == F.col("corpus_split")
    sent = placed.groupBy("run_id").agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("split").isNull()).alias("unknown_utterances"),
        F.count_if(~own_split).alias("other_split"),
        F.count_if(~F.col("usable")).alias("unusable"),
        F.count_if(own_split & F.col("usable")).alias("fitting"),
        F.max("source_id").alias("last_id"),
    )
    audited = settings.withColumn("known_run", F.lit(True)).join(sent, "run_id", "full")
    last = audited.where("in_order and last_id is not null").select(F.col("corpus_split").alias("split"), F.col("last_id").alias("source_id"), "run_id", F.lit(0).cast("long").alias("n"))
    counted = known.where("usable").select("split", "source_id", F.lit(-1).cast("long").alias("run_id"), F.lit(1).cast("long").alias("n"))
    reached = running_totals(counted.unionByName(last), ["split"], ["source_id", "run_id"], ["n"]).where("run_id >= 0")
    zero = F.lit(0).cast("long")
    return audited.join(reached.select("run_id", F.col("n_so_far").alias("expected")), "run_id", "left").select(
        "run_id",
        F.coalesce("known_run", F.lit(False)).alias("known_run"),
        *[F.coalesce(c, zero).alias(c) for c in ("requests", "unknown_utterances")],
        F.when(F.col("known_run"), F.coalesce("other_split", zero)).alias("wrong_split"),
        F.coalesce("unusable", zero).alias("unusable"),
        F.when(F.col("in_order"), F.coalesce(F.col("expected") - F.col("fitting"), zero)).alias("skipped"),
    )


def comparable_block_rates(counts: DataFrame, utterances: DataFrame, taxonomy: Taxonomy, split: str = "test") -> DataFrame:
    """Class block rates as if every run had the label mix of the whole ``split``.

    ``counts`` are the runs' label-set counts. ``coverage`` is the share of the corpus whose
    label sets a run has; its rates stand for the rest too, and without any there is none.
    """
    names = taxonomy.decode(F.col("label"))
    mix = corpus.usable(utterances, taxonomy, split).groupBy(coarse_class(names).alias("category_big"), label_set_key(names).alias("category")).agg(F.count("*").alias("utterances"))
    share = F.col("utterances") / F.sum("utterances").over(Window.partitionBy("category_big"))
    weighted = counts.join(mix.withColumn("weight", share), ["category_big", "category"], "left")
    rate = F.col("filtered_count") / F.col("rows")
    rates = weighted.groupBy("run_id", "category_big").agg(
        F.sum("rows").alias("rows"), F.sum("filtered_count").alias("filtered"),
        F.coalesce(F.sum("weight"), F.lit(0.0)).alias("coverage"),
        F.sum(F.col("weight") * rate).alias("weighted"), F.min(rate).alias("lowest"), F.max(rate).alias("highest"),
    )
    # Rounding must not take a mean beyond the rates that it is made of.
    mean = F.greatest("lowest", F.least(F.col("highest"), F.col("weighted") / F.nullif(F.col("coverage"), F.lit(0.0))))
    standard = F.when(F.col("coverage") > 0, mean)
    return rates.select("run_id", "category_big", ratio(F.col("filtered"), F.col("rows")).alias("raw_rate"), standard.alias("standard_rate"), "coverage")
