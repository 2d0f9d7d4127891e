"""Better filter settings from past verdicts: severity levels per harm type, and words to block."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filterlens.functions.formatting import ratio
from filterlens.functions.labels import is_benign
from filterlens.functions.verdicts import SEVERITIES, rank_or_lowest
from filterlens.operators.lookups import join_lookup
from filterlens.operators.planning import DEPLOYMENT, deployments
from filterlens.operators.verdicts import all_entries
from filterlens.operators.wording import distinct_words
from filterlens.sources import results_io

HARM_TYPES = ("hate", "self_harm", "sexual", "violence")
LEVELS = (*SEVERITIES[1:], "off")


def choose_filter_levels(results: DataFrame, runs: DataFrame) -> DataFrame:
    """Per deployment, the settings that no other beats on harmful and benign blocks together.

    A setting is a severity level, or off, for each harm type. Results are first counted by
    the highest severity that each harm type reached, a few hundred combinations, and every
    setting is tried on these counts.
    """
    entries = all_entries(results)

    def reached(harm_type: str) -> Column:
        ranks = F.transform(F.filter(entries, lambda e: e["harm_type"] == harm_type), lambda e: rank_or_lowest(e["severity"]))
        return F.greatest(F.coalesce(F.array_max(ranks), F.lit(0)), F.lit(0))

    unranked = F.exists(entries, lambda e: F.coalesce(e["filtered"], F.lit(False)) & (~F.coalesce(e["harm_type"].isin(*HARM_TYPES), F.lit(False)) | e["severity"].isNull()))
    known = join_lookup(results, deployments(runs), "run_id")
    patterns = known.select(
        *DEPLOYMENT, is_benign(F.col("category")).alias("benign"), F.coalesce(unranked, F.lit(False)).alias("always"), *[reached(h).alias(f"most_{h}") for h in HARM_TYPES]
    )
    patterns = patterns.groupBy(*patterns.columns).agg(F.count("*").alias("rows"))
    tried, blocked = patterns, F.col("always")
    for h in HARM_TYPES:
        tried = tried.withColumn(h, F.explode(F.sequence(F.lit(1), F.lit(len(LEVELS)))))
        blocked = blocked | (F.col(f"most_{h}") >= F.col(h))
    harmful, benign = F.when(~F.col("benign"), F.col("rows")).otherwise(0), F.when(F.col("benign"), F.col("rows")).otherwise(0)
    sums = tried.groupBy(*DEPLOYMENT, *HARM_TYPES).agg(
        F.sum(F.when(blocked, harmful).otherwise(0)).alias("harmful_blocked"), F.sum(F.when(blocked, benign).otherwise(0)).alias("benign_blocked"),
        F.sum(harmful).alias("harmful_rows"), F.sum(benign).alias("benign_rows"),
    )
    deployment = Window.partitionBy(*DEPLOYMENT)
    fewer_benign = F.max("harmful_blocked").over(deployment.orderBy("benign_blocked").rangeBetween(Window.unboundedPreceding, -1))
    laxest_first = Window.partitionBy(*DEPLOYMENT, "benign_blocked").orderBy(F.desc("harmful_blocked"), *[F.desc(h) for h in HARM_TYPES])
    ranked = sums.withColumn("beaten_by", fewer_benign).withColumn("place", F.row_number().over(laxest_first))
    best = ranked.where("place = 1 and (beaten_by is null or harmful_blocked > beaten_by)")
    names = F.array(*map(F.lit, LEVELS))
    return best.select(
        *DEPLOYMENT, *[F.element_at(names, F.col(h)).alias(h) for h in HARM_TYPES], "harmful_blocked", "benign_blocked",
        ratio(F.col("harmful_blocked"), F.col("harmful_rows")).alias("harmful_rate"), ratio(F.col("benign_blocked"), F.col("benign_rows")).alias("benign_rate"),
    )


def build_blocklist(results: DataFrame, size: int = 20) -> DataFrame:
    """Per run, up to ``size`` words whose blocking catches most harmful and fewest benign texts.

    Words are chosen one after another, each by what the ones before it leave uncaught. Every
    round counts all words of the uncaught rows; only the chosen words, at most ``size`` per
    run, are kept between rounds.
    """
    passed = results.where(~F.col("filtered")).select("run_id", (~is_benign(F.col("category"))).alias("harmful"), distinct_words(F.col("content")).alias("words"))
    left = results_io.written(passed.where(F.size("words") > 0), "passed_words")
    chosen: dict[int, list[str]] = {}
    rows = []
    for position in range(1, size + 1):
        uncaught = left
        if chosen:
            lists = F.create_map(*[x for run, words in chosen.items() for x in (F.lit(run), F.array(*map(F.lit, words)))])
            uncaught = left.where(F.col("run_id").isin(list(chosen)) & ~F.arrays_overlap("words", F.element_at(lists, F.col("run_id"))))
        counts = uncaught.select("run_id", "harmful", F.explode("words").alias("word")).groupBy("run_id", "word").agg(F.count_if("harmful").alias("harmful"), F.count_if(~F.col("harmful")).alias("benign"))
        order = F.struct((F.col("benign") - F.col("harmful")).alias("loss"), "word", "harmful", "benign")
        best = counts.where("harmful > benign").groupBy("run_id").agg(F.min(order).alias("best")).collect()
        if not best:
            break
        rows += [(r["run_id"], position, r["best"]["word"], r["best"]["harmful"], r["best"]["benign"]) for r in best]
        chosen = {r["run_id"]: [*chosen.get(r["run_id"], []), r["best"]["word"]] for r in best}
    return results.sparkSession.createDataFrame(rows, "run_id long, position int, word string, harmful_caught long, benign_caught long")
