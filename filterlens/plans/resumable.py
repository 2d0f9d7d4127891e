"""Scoring that can stop at any time and go on without paying for a call twice.

Calls are made in slices, and each slice is saved before the next begins. A request makes
one call per slice, so that waiting for a rate limit holds up nobody else. Whoever starts
the job again finds out from the saved calls what is left to do. A stop loses at most the
calls of the slice under way, so ``slice_rows`` bounds what may be paid for again.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filterlens import schemas
from filterlens.operators import calls, inference
from filterlens.sources import results_io

REQUEST = ["run_id", "source_id"]


def saved_calls(spark: SparkSession, path: str) -> DataFrame:
    """All calls saved under ``path``, with the ``start`` of the job that made them, counted from 0."""
    schema = T.StructType([*schemas.CALL_LOG.fields, T.StructField("start", T.IntegerType())])
    if not results_io.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def request_progress(saved: DataFrame, max_retries: DataFrame | None = None) -> DataFrame:
    """Per request its ``calls``, the last one's ``outcome`` and time, and whether it is ``done``.

    A request is done once it has an outcome other than a rate limit, or as many calls as
    ``max_retries`` (by request) allows.
    """
    state = calls.parsed_calls(saved).groupBy(*REQUEST).agg(
        F.count("*").cast("int").alias("calls"), F.max_by("outcome", "attempt").alias("outcome"), F.max("requested_at").alias("called_at")
    )
    answered = F.col("outcome") != "rate_limited"
    if max_retries is None:
        return state.withColumn("done", answered)
    return state.join(max_retries.select(*REQUEST, "max_retries"), REQUEST).withColumn("done", answered | (F.col("calls") > F.col("max_retries"))).drop("max_retries")


def score_in_slices(
    requests: DataFrame,
    factory: inference.ScorerFactory,
    path: str,
    slice_rows: int = 500,
    concurrency: int = 8,
    pacing: inference.Pacing = inference.Pacing(),
    clock: inference.Clock = inference.Clock(),
) -> Iterator[int]:
    """Call the model for every request that isn't done, saving the calls under ``path``.

    Yields the number of the slice after each one that is saved; whoever iterates may stop
    there, or be stopped at any time, and call this again later with the same ``path``.
    """
    spark = requests.sparkSession
    start = (saved_calls(spark, path).agg(F.max("start")).first()[0] or 0) + 1 if results_io.path_exists(spark, path) else 0
    number = 0
    while True:
        progress = request_progress(saved_calls(spark, path), requests)
        waited = F.timestamp_micros(F.unix_micros("called_at") + (F.col("calls") * pacing.backoff_step_s * 1_000_000).cast("long"))
        next_call = F.coalesce("calls", F.lit(0)) + 1
        owed = requests.join(progress, REQUEST, "left").where(~F.coalesce("done", F.lit(False)))
        owed = owed.select(*requests.columns, next_call.alias("first_attempt"), next_call.alias("last_attempt"), waited.alias("not_before"))
        owed = results_io.written(owed, "owed_requests")
        left = owed.count()
        if not left:
            return
        slices = max(min(left, 2), -(-left // slice_rows))
        for k in range(slices):
            called = inference.score_requests(owed.where(F.pmod("id", F.lit(slices)) == k), factory, concurrency, pacing, clock)
            called.write.parquet(f"{path}/start={start}/slice={number}")
            yield number
            number += 1


def resumption_report(requests: DataFrame, saved: DataFrame) -> DataFrame:
    """Per request, what was done before the job last started, what after, and how it ended."""
    last = saved.agg(F.max("start")).first()[0]
    before = request_progress(saved.where(F.col("start") < last), requests).select(*REQUEST, "done", F.col("calls").alias("calls_before"))
    after = request_progress(saved).select(*REQUEST, "calls", "outcome")
    calls_before = F.coalesce("calls_before", F.lit(0))
    return requests.join(after, REQUEST).join(before, REQUEST, "left").select(
        "run_id", "id", "source_id",
        F.coalesce("done", F.lit(False)).alias("done_before_stop"),
        calls_before.alias("calls_before"),
        (F.col("calls") - calls_before).alias("calls_after"),
        "outcome",
    )
