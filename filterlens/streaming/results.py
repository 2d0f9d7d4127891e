"""Keeping results, block rates and hourly call statistics current from a growing log.

The call log is read as a file stream (new Parquet files in a folder, in arrival
order). Each micro-batch is parsed as in the batch jobs and kept in a log of attempts;
the requests, or the hours, that it touches are then computed anew from all their
attempts and upserted into change-log tables. A row arriving days late so still updates
its request, repeated deliveries count once, and nothing is dropped for lateness. No
state is held in memory between batches: it lies in the log of attempts, of which a
batch skips what lies far from the runs or days that it touches. The query checkpoint records which
input files were processed, so a restart resumes without losing or repeating rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from filterlens import schemas
from filterlens.functions.formatting import hour_start
from filterlens.functions.labels import BENIGN, HARMFUL
from filterlens.operators import calls, metrics
from filterlens.operators.lookups import join_lookup
from filterlens.streaming import changelog

REQUEST_KEY = ("run_id", "source_id")
HOURLY_KEY = ("run_id", "hour", "status")
# Result columns the block rates read.
RATE_COLUMNS = ("category", "filtered")
# Tasks that write a run's results in one batch.
TASKS_PER_RUN = 4
FAILURE_COLUMNS = ("run_id", "source_id", "request_id", "reason", "attempts", "last_http_status")


def read_log_stream(spark: SparkSession, log_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The call log as a stream of new Parquet files, oldest first."""
    reader = spark.readStream.schema(schemas.CALL_LOG)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(log_dir)


def land(spark: SparkSession, attempts: DataFrame, path: str, batch_id: int, near: str) -> tuple[DataFrame, DataFrame]:
    """Add a batch's attempts to the log at ``path``; returns them, and the earlier ones that may share a value of ``near``.

    A batch is a few files sorted by ``near``, a long column, whose statistics let readers skip the rest. Folders by
    value would grow with the days and runs of the log, and every batch would have to list them all.
    """
    changelog.append_batch(attempts, path, batch_id, order=near)
    log = spark.read.schema(T.StructType([*attempts.schema.fields, T.StructField("batch_id", T.LongType())])).parquet(path)
    new = log.where(F.col("batch_id") == batch_id)
    touched = [r[0] for r in new.select(near).where(F.col(near).isNotNull()).distinct().collect()]
    within = reduce(or_, [F.col(near).between(*span) for span in changelog.spans(touched)], F.lit(False))
    earlier = log.where((F.col("batch_id") < batch_id) & within)
    return new.drop("batch_id"), earlier.drop("batch_id")


def changed_requests(arrived: DataFrame, path: str, batch_id: int) -> DataFrame:
    """The states of the requests with attempts in this batch, from all their attempts so far."""
    parsed = calls.parsed_calls(arrived).drop("error_code", "usage")
    new, earlier = land(arrived.sparkSession, parsed, path, batch_id, "run_id")
    own = earlier.join(new.select(*REQUEST_KEY).distinct(), list(REQUEST_KEY), "left_semi")
    return calls.folded(new.unionByName(own), new.count() + earlier.count())


@dataclass
class ResultsSink:
    """foreachBatch sink: turns newly logged calls into result-row upserts.

    Every changed request is written with its settled ``state``; a request that
    stops being a result (a later attempt failed) is written too, so the latest
    view drops it. With ``failures_path`` set, the same requests are upserted into
    the failures table, where a request leaves once a later attempt settles it and
    its reason changes as attempts arrive. With ``rates_path`` set, the block rates
    of the runs touched by the batch are recomputed from the latest results and
    replaced.
    """

    utterances: DataFrame
    label_names: DataFrame
    runs: DataFrame
    attempts_path: str
    results_path: str
    rates_path: str | None = None
    failures_path: str | None = None

    def __call__(self, arrived: DataFrame, batch_id: int) -> None:
        spark = arrived.sparkSession
        changed = changed_requests(arrived, self.attempts_path, batch_id)
        labelled = calls.with_labels(changed, self.utterances, self.label_names)
        ledger = join_lookup(labelled, self.runs.select("run_id", "max_retries"), "run_id", "left")
        ledger = ledger.withColumn("state", calls.ledger_state())
        reused = bool(self.failures_path or self.rates_path)
        if reused:
            # Read more than once (results, failures, touched runs); keep the batch's ledger.
            ledger = ledger.persist()
        try:
            rows = calls.result_columns(ledger).withColumn("is_result", F.col("state") == "result").drop("state")
            # A few files per run, not one of every run from each task.
            rows = rows.repartition("run_id", F.pmod("source_id", F.lit(TASKS_PER_RUN)))
            changelog.append_batch(rows, self.results_path, batch_id, group="run_id")
            if self.failures_path:
                failures = ledger.select(
                    *FAILURE_COLUMNS[:3],
                    F.col("state").alias("reason"),
                    *FAILURE_COLUMNS[4:],
                    (F.col("state") != "result").alias("is_failed"),
                )
                changelog.append_batch(failures, self.failures_path, batch_id)
            if self.rates_path:
                # One row per run touched by the batch: bounded by the runs table.
                touched = [r.run_id for r in ledger.select("run_id").distinct().collect()]
                # Files without rows make a batch that touches no run.
                if touched:
                    self._replace_rates(spark, touched, batch_id)
        finally:
            if reused:
                ledger.unpersist()

    def _replace_rates(self, spark: SparkSession, touched: list[int], batch_id: int) -> None:
        # Only the touched runs' folders are read; untouched runs keep their rates.
        current = current_results(spark, self.results_path, RATE_COLUMNS, runs=touched)
        rates = metrics.rate_by_class(metrics.label_set_counts(current))
        # A class that lost its last row gets an empty one, which replaces its old rate.
        classes = spark.createDataFrame([(r, c) for r in touched for c in (HARMFUL, BENIGN)], "run_id long, category_big string")
        rates = classes.join(rates, ["run_id", "category_big"], "left")
        changelog.append_batch(rates, self.rates_path, batch_id)


def current_results(
    spark: SparkSession, results_path: str, columns: tuple[str, ...] | None = None, runs: list | None = None
) -> DataFrame:
    """The results table as of the last completed batch, optionally some columns or runs."""
    view = changelog.latest(spark, results_path, REQUEST_KEY, (*columns, "is_result") if columns else None, runs)
    return view.where(F.col("is_result")).drop("is_result")


def current_failures(spark: SparkSession, failures_path: str) -> DataFrame:
    """The failures table as of the last completed batch."""
    view = changelog.latest(spark, failures_path, REQUEST_KEY)
    return view.where(F.col("is_failed")).select(*FAILURE_COLUMNS)


def current_rates(spark: SparkSession, rates_path: str) -> DataFrame:
    return changelog.latest(spark, rates_path, ("run_id", "category_big")).where(F.col("rows").isNotNull()).select(
        "run_id", "category_big", "rows", "filtered_count", "filtered_mean"
    )


def start_results_stream(
    spark: SparkSession,
    log_dir: str,
    utterances: DataFrame,
    label_names: DataFrame,
    runs: DataFrame,
    out_dir: str,
    with_rates: bool = False,
    available_now: bool = True,
    files_per_trigger: int | None = None,
    with_failures: bool = False,
) -> StreamingQuery:
    """Start (or resume from its checkpoint) the stream that keeps results current.

    Writes ``attempts`` and ``results`` under ``out_dir``, plus ``block_rates`` and
    ``failed_requests`` when asked for.
    """
    out = out_dir.rstrip("/")
    sink = ResultsSink(
        utterances,
        label_names,
        runs,
        f"{out}/attempts",
        f"{out}/results",
        f"{out}/block_rates" if with_rates else None,
        f"{out}/failed_requests" if with_failures else None,
    )
    log = read_log_stream(spark, log_dir, files_per_trigger)
    writer = log.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def changed_hours(arrived: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Attempts and call time of each run, UTC hour and status that this batch adds to, repeated deliveries once."""
    hour = hour_start(F.col("requested_at"))
    attempts = arrived.select("attempt_id", "run_id", hour.alias("hour"), "status", "elapsed_s", F.unix_date(F.to_date(hour)).cast("long").alias("day"))
    new, earlier = land(arrived.sparkSession, attempts, path, batch_id, "day")
    own = earlier.join(new.select(*HOURLY_KEY).distinct(), list(HOURLY_KEY), "left_semi")
    return new.unionByName(own).dropDuplicates(["attempt_id"]).groupBy(*HOURLY_KEY).agg(
        F.count(F.lit(1)).alias("attempts"), F.sum("elapsed_s").alias("elapsed_s")
    )


def start_hourly_stream(
    spark: SparkSession, log_dir: str, out_dir: str, available_now: bool = True, files_per_trigger: int | None = None
) -> StreamingQuery:
    """Start (or resume) the stream that keeps hourly call statistics current.

    Hours are fixed one-hour windows of ``requested_at``. A window never closes, so
    attempts logged days late still count in their hour.
    """
    out = out_dir.rstrip("/")

    def sink(arrived: DataFrame, batch_id: int) -> None:
        changelog.append_batch(changed_hours(arrived, f"{out}/attempts", batch_id), f"{out}/hourly", batch_id)

    log = read_log_stream(spark, log_dir, files_per_trigger)
    writer = log.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_hourly(spark: SparkSession, out_dir: str) -> DataFrame:
    view = changelog.latest(spark, f"{out_dir.rstrip('/')}/hourly", HOURLY_KEY)
    return view.select("run_id", "hour", "status", "attempts", F.coalesce("elapsed_s", F.lit(0.0)).alias("elapsed_s"))
