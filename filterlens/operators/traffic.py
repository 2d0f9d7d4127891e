"""Operational views of the call log: throughput, latency, lateness, errors and tokens.

All of them work on distinct attempts. Grouping keys are per run (and hour or
status), so aggregation is partial on the map side and only a handful of rows per
key crosses the shuffle, however large the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filterlens.functions.formatting import hour_start, seconds_between
from filterlens.operators.calls import dedup_call_log, parsed_calls

# Relative accuracy of approximate quantiles: 1/10000 of the rank range.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def hourly_call_stats(call_log: DataFrame) -> DataFrame:
    """Attempts and summed call time per run, UTC hour of sending and status."""
    calls = dedup_call_log(call_log.select("attempt_id", "run_id", "status", "requested_at", "elapsed_s"))
    return calls.groupBy("run_id", hour_start(F.col("requested_at")).alias("hour"), "status").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.coalesce(F.sum("elapsed_s"), F.lit(0.0)).alias("elapsed_s"),
    )


def late_rows(call_log: DataFrame, threshold_s: float = 3600.0) -> DataFrame:
    """Attempts that reached the log more than ``threshold_s`` after they were sent."""
    delay = seconds_between(F.col("requested_at"), F.col("logged_at"))
    late = call_log.select("attempt_id", "run_id", "status", delay.alias("delay_s")).where(F.col("delay_s") > threshold_s)
    return late.dropDuplicates(["attempt_id"])


def latency_quantiles(call_log: DataFrame) -> DataFrame:
    """Approximate p50, p90 and p99 of call time per run; each is an observed value."""
    calls = dedup_call_log(call_log.select("attempt_id", "run_id", "elapsed_s")).where(F.col("elapsed_s").isNotNull())
    q = F.percentile_approx("elapsed_s", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return calls.groupBy("run_id").agg(F.count(F.lit(1)).alias("attempts"), q.alias("_q")).select(
        "run_id",
        "attempts",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def error_codes(call_log: DataFrame) -> DataFrame:
    """Failed and rate-limited attempts per run, status, HTTP code and body error code."""
    attempts = dedup_call_log(parsed_calls(call_log))
    failing = attempts.where(F.col("outcome").isin("failed", "rate_limited"))
    return failing.groupBy("run_id", "status", "http_status", F.col("error_code").alias("code")).agg(
        F.count(F.lit(1)).alias("attempts")
    )


def token_usage_by_run(call_log: DataFrame) -> DataFrame:
    """Token use of answered attempts per run, to estimate what a benchmark costs."""
    answered = dedup_call_log(parsed_calls(call_log)).where(F.col("outcome") == "answered")

    def total(field: str):
        return F.coalesce(F.sum(F.col("usage")[field].try_cast("bigint")), F.lit(0)).cast("long").alias(field)

    return answered.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("answered"),
        total("prompt_tokens"),
        total("completion_tokens"),
        total("total_tokens"),
    )


def approx_distinct_texts(call_log: DataFrame, utterances: DataFrame) -> DataFrame:
    """Per run, a sketch estimate of distinct texts sent, and the exact request count."""
    requests = call_log.select("run_id", "source_id").distinct()
    texts = requests.join(utterances.select("source_id", "text"), "source_id", "left")
    return texts.groupBy("run_id").agg(
        F.approx_count_distinct("text", DISTINCT_RSD).alias("distinct_texts"),
        F.count(F.lit(1)).alias("requests"),
    )
