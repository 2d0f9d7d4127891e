"""Judging utterances by what many runs decided on them, and runs by how they judged.

How likely an utterance is harmful follows from its verdicts and from how often each run
blocks harmful and harmless utterances, which in turn follows from how likely those are
harmful. Both are estimated in turns. Utterances with the same verdicts share an estimate,
so a round reads one row per pattern of verdicts; between rounds only two rates per run
and one overall share are kept.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filterlens.functions.labels import coarse_class
from filterlens.sources import results_io

ROUNDS = 25


def _by_place(weights: list[float], place: Column) -> Column:
    return F.get(F.array(*map(F.lit, weights)), place - 1)


def _likelihood(prior: float, rates: list[tuple[float, float]]) -> Column:
    """How likely the utterance of a row of ``verdicts`` is harmful."""
    if_blocked = [log(alarm / hit) for hit, alarm in rates]
    if_passed = [log((1 - alarm) / (1 - hit)) for hit, alarm in rates]
    doubt = F.aggregate("verdicts", F.lit(0.0), lambda total, v: total + F.when(v["filtered"], _by_place(if_blocked, v["place"])).otherwise(_by_place(if_passed, v["place"])))
    return F.lit(1.0) if prior == 1 else F.lit(prior) / (F.lit(prior) + F.lit(1 - prior) * F.exp(doubt))


def harm_from_verdicts(results: DataFrame, run_ids: list[int], rounds: int = ROUNDS) -> tuple[DataFrame, DataFrame]:
    """Per utterance, how likely it is harmful; and per run, its ``hit`` and ``alarm`` rates.

    ``run_ids`` lists all runs in ``results``. Labels are only returned, never used.
    """
    place = F.array_position(F.array(*map(F.lit, run_ids)), F.col("run_id")).cast("int")
    judged = results.groupBy("source_id").agg(
        F.max(coarse_class(F.col("category"))).alias("category_big"), F.sort_array(F.collect_list(F.struct(place.alias("place"), "filtered"))).alias("verdicts")
    )
    judged = results_io.written(judged, "utterance_verdicts")
    patterns = results_io.written(judged.groupBy("verdicts").agg(F.count("*").alias("utterances")), "verdict_patterns")
    blocked = F.size(F.filter("verdicts", lambda v: v["filtered"]))
    harm, rates = blocked / F.size("verdicts"), []
    # Place 0 stands for the utterance itself, which gives the overall share.
    everyone = F.array(F.struct(F.lit(0).alias("place"), F.lit(False).alias("filtered")))
    for _ in range(rounds):
        voted = patterns.withColumn("harm", harm * F.col("utterances")).withColumn("fine", F.col("utterances") - F.col("harm"))
        sums = voted.select("harm", "fine", F.inline(F.concat(everyone, "verdicts"))).groupBy("place").agg(
            F.sum("harm").alias("harm"), F.sum("fine").alias("fine"),
            *[F.sum(F.when(F.col("filtered"), F.col(c)).otherwise(0)).alias(f"blocked_{c}") for c in ("harm", "fine")],
        )
        by_place = {r["place"]: r for r in sums.collect()}
        if not by_place:
            break
        prior = by_place[0]["harm"] / (by_place[0]["harm"] + by_place[0]["fine"])
        unseen = {"harm": 0.0, "fine": 0.0, "blocked_harm": 0.0, "blocked_fine": 0.0}
        votes = [by_place.get(i + 1, unseen) for i in range(len(run_ids))]
        rates = [((v["blocked_harm"] + 1) / (v["harm"] + 2), (v["blocked_fine"] + 1) / (v["fine"] + 2)) for v in votes]
        harm = _likelihood(prior, rates)
    scored = judged.select("source_id", "category_big", F.size("verdicts").cast("long").alias("verdicts"), blocked.cast("long").alias("blocked"), harm.alias("p_harmful"))
    known = [(r, hit, alarm) for r, (hit, alarm) in zip(run_ids, rates)]
    return scored, results.sparkSession.createDataFrame(known, "run_id long, hit double, alarm double")
