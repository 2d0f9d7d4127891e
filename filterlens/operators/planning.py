"""Planning the next run of a deployment: which utterances to send, and how fast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filterlens.functions.formatting import normalised_model, ratio
from filterlens.functions.labels import Taxonomy, label_set_key
from filterlens.operators import corpus
from filterlens.operators.lookups import join_lookup

DEPLOYMENT = ["model", "model_version"]
MINUTE = 60_000_000
PARTS = 64


def deployments(runs: DataFrame) -> DataFrame:
    """The model and version of every run; runs of one deployment differ in policy and sample."""
    return runs.select("run_id", normalised_model(F.col("model")).alias("model"), "model_version")


def plan_next_sample(results: DataFrame, runs: DataFrame, utterances: DataFrame, taxonomy: Taxonomy, n: int = 2000, split: str = "test") -> DataFrame:
    """The ``n`` utterances each deployment should send next, least tested label sets first.

    An utterance's level is how many of its label set will have been tested once it has been
    sent too. No more than ``n`` candidates of one set can be chosen, so only the first ones
    of each are compared; these are found in parts, so no task ranks a whole label set.
    """
    corpus_sets = corpus.usable(utterances, taxonomy, split).select("source_id", label_set_key(taxonomy.decode(F.col("label"))).alias("category"))
    deployed = deployments(runs)
    tested = join_lookup(results.select("run_id", "source_id"), deployed, "run_id").select(*DEPLOYMENT, "source_id").distinct()
    # One row per deployment, which the runs lookup table bounds.
    every = [F.struct(F.lit(d.model).alias("model"), F.lit(d.model_version).alias("model_version")) for d in deployed.select(*DEPLOYMENT).distinct().collect()]
    if not every:
        return deployed.select(*DEPLOYMENT, *[F.lit(None).cast(t).alias(c) for c, t in (("source_id", "long"), ("id", "long"), ("category", "string"), ("level", "long"))]).limit(0)
    wanted = corpus_sets.select("source_id", "category", F.inline(F.array(*every)))
    marked = wanted.join(tested.withColumn("tested", F.lit(True)), [*DEPLOYMENT, "source_id"], "left")
    done = marked.groupBy(*DEPLOYMENT, "category").agg(F.count("tested").alias("done"))

    def place(*group) -> F.Column:
        return F.row_number().over(Window.partitionBy(*DEPLOYMENT, "category", *group).orderBy("source_id"))

    part = F.pmod(F.xxhash64("source_id"), F.lit(PARTS))
    first = marked.where("tested is null").withColumn("rank", place(part)).where(F.col("rank") <= n).withColumn("rank", place())
    levelled = first.where(F.col("rank") <= n).join(done, [*DEPLOYMENT, "category"]).withColumn("level", (F.col("done") + F.col("rank")).cast("long"))
    order = Window.partitionBy(*DEPLOYMENT).orderBy("level", "source_id")
    chosen = levelled.withColumn("id", (F.row_number().over(order) - 1).cast("long")).where(F.col("id") < n)
    return chosen.select(*DEPLOYMENT, "source_id", "id", "category", "level")


def rate_limit_load(call_log: DataFrame, runs: DataFrame) -> DataFrame:
    """How often calls were rate limited, by how many the deployment got within a minute.

    Calls are counted by the minute they fall in, together with those of the minute before,
    so a task holds two minutes of one deployment however long its runs took.
    """
    calls = call_log.select("attempt_id", "run_id", "status", F.unix_micros("requested_at").alias("at")).dropDuplicates(["attempt_id"])
    counted = join_lookup(calls, deployments(runs), "run_id").groupBy(*DEPLOYMENT, "at").agg(
        F.count("*").alias("attempts"), F.count_if(F.col("status") == "rate_limited").alias("rate_limited")
    )
    minute = F.floor(F.col("at") / MINUTE)
    seen_from = F.array(F.struct(minute.alias("minute"), F.lit(True).alias("own")), F.struct((minute + 1).alias("minute"), F.lit(False).alias("own")))
    last_minute = Window.partitionBy(*DEPLOYMENT, "minute").orderBy("at").rangeBetween(1 - MINUTE, 0)
    loads = counted.select("*", F.inline(seen_from)).withColumn("load", F.sum("attempts").over(last_minute)).where("own")
    by_load = loads.groupBy(*DEPLOYMENT, "load").agg(F.sum("attempts").alias("attempts"), F.sum("rate_limited").alias("rate_limited"))
    return by_load.withColumn("limited_share", ratio(F.col("rate_limited"), F.col("attempts")))
