"""Jobs that persist tables: clean corpus, results, reports, exports, refreshes.

Each job takes ``(spark, tables_root, out_dir=None)``. Without ``out_dir`` it writes
under the session's shared checkpoint folder (see :mod:`filterlens.session`). Every
job materialises its expensive intermediate once as Parquet and derives all of its
outputs from that written table, so no step re-parses the call log and a lost
executor costs only the tasks it ran.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filterlens import schemas
from filterlens.operators import calls, consensus, corpus, legacy, metrics, runs
from filterlens.operators.lookups import join_lookup
from filterlens.plans import jobs
from filterlens.session import work_dir
from filterlens.sources import results_io
from filterlens.sources.tables import Tables


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return (out_dir or work_dir(spark, name)).rstrip("/")


def validate_corpus(spark: SparkSession, tables_root: str, out_dir: str | None = None) -> DataFrame:
    """Write usable utterances as the clean corpus and the rest, with reasons, to quarantine."""
    out = _out(spark, out_dir, "validate_corpus")
    t = Tables(spark, tables_root)
    clean, quarantine = corpus.validate_corpus(t.utterances, jobs._taxonomy(t))
    clean.write.mode("overwrite").partitionBy("split").parquet(f"{out}/clean_corpus")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").select("source_id", "split", "reason")


def ingest_results(
    spark: SparkSession, call_log: DataFrame, utterances: DataFrame, label_names: DataFrame, runs_table: DataFrame,
    out: str,
) -> tuple[str, str]:
    """Write the results table and the failures table, both partitioned by run.

    The request ledger is written once to a staging folder; results and failures are
    split from it. An ingest replaces the rows of exactly the runs it saw, in both tables:
    a request that failed before and is settled now leaves the failures table.
    """
    staging = results_io.staging_path(out)
    ledger = calls.request_ledger(call_log, utterances, label_names, runs_table)
    ledger.write.parquet(staging)
    stored = spark.read.parquet(staging)
    results_path, failures_path = f"{out}/results", f"{out}/failed_requests"
    results_io.overwrite_runs(calls.results_full(stored), stored, results_path)
    results_io.overwrite_runs(calls.failed_requests(stored), stored, failures_path)
    results_io.remove_own_path(spark, staging)
    return results_path, failures_path


def read_results(spark: SparkSession, results_path: str) -> DataFrame:
    """The stored results table, in its canonical column order, annotations included."""
    schema = T.StructType(schemas.RESULTS.fields + [T.StructField(f"{at}_annotations", schemas.ANNOTATIONS) for at in ("prompt", "completion")])
    return results_io.read_runs(spark, results_path, schema)


def ingest_call_log(spark: SparkSession, tables_root: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the call log into the results and failures tables; return the results."""
    out = _out(spark, out_dir, "ingest_call_log")
    t = Tables(spark, tables_root)
    results_path, _ = ingest_results(spark, t.call_log, t.utterances, t.label_names, t.runs, out)
    return calls.results_table(read_results(spark, results_path))


def _reports(counts: DataFrame, names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Label-set and class report rows keyed by run and report name, in report order."""
    named = join_lookup(counts, names, "run_id", "left")
    label_sets = metrics.rate_by_label_set(named, by=("run_id", "run_name")).select(
        "run_id",
        F.concat(F.lit("eval-"), "run_name").alias("report"),
        "category_big", "category", "filtered_count", "filtered_mean", "position",
    )
    classes = metrics.rate_by_class(named, by=("run_id", "run_name")).select(
        "run_id",
        F.concat(F.lit("eval-avg-"), "run_name").alias("report"),
        "category_big", "filtered_count", "filtered_mean",
    )
    return label_sets, classes


def write_reports(label_sets: DataFrame, classes: DataFrame, out: str, source: str = "run_id") -> None:
    """One small CSV per run or file (``source``) and report name.

    Reruns share a name, and so do files in different folders; the source keeps their
    reports apart. Reports are aggregates, so one task each suffices.
    """
    (
        label_sets.repartition(source).sortWithinPartitions(source, "report", "position").drop("position")
        .write.mode("overwrite").options(**results_io.CSV_WRITE).partitionBy(source, "report").csv(f"{out}/label_set_reports")
    )
    (
        classes.repartition(source).sortWithinPartitions(source, "report", "category_big")
        .write.mode("overwrite").options(**results_io.CSV_WRITE).partitionBy(source, "report").csv(f"{out}/class_reports")
    )


def evaluate_runs(spark: SparkSession, tables_root: str, out_dir: str | None = None) -> DataFrame:
    """Evaluate every run: write its reports and confusion cells, return the summary."""
    out = _out(spark, out_dir, "evaluate_runs")
    t = Tables(spark, tables_root)
    counts_path = f"{out}/label_set_counts"
    metrics.label_set_counts(calls.results_full(jobs.ledger(t, detail=False))).write.mode("overwrite").parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    names = runs.run_names(t.runs)
    label_sets, classes = _reports(counts, names)
    write_reports(label_sets, classes, out)
    cm = metrics.confusion_matrix(counts)
    cells = metrics.confusion_cells(cm, names)
    cells.write.mode("overwrite").parquet(f"{out}/confusion_cells")
    return jobs.evaluation_summary(cm, names)


def evaluate_legacy_files(spark: SparkSession, tables_root: str, out_dir: str | None = None) -> DataFrame:
    """Evaluate each saved file; write its label-set and class reports named from its run name."""
    out = _out(spark, out_dir, "evaluate_legacy_files")
    t = Tables(spark, tables_root)
    counts_path = f"{out}/label_set_counts"
    legacy.legacy_label_set_counts(t.legacy_results).write.mode("overwrite").parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    identity = legacy.legacy_run_identity(t.legacy_results).select("file_name", "run_name")
    named = join_lookup(counts, identity, "file_name", "left")
    label_sets = metrics.rate_by_label_set(named, by=("file_name", "run_name")).select(
        "file_name",
        F.concat(F.lit("eval-"), "run_name").alias("report"),
        "category_big", "category", "filtered_count", "filtered_mean", "position",
    )
    classes = metrics.rate_by_class(named, by=("file_name", "run_name")).select(
        "file_name",
        F.concat(F.lit("eval-avg-"), "run_name").alias("report"),
        "category_big", "filtered_count", "filtered_mean",
    )
    write_reports(label_sets, classes, out, "file_name")
    return legacy.evaluate_legacy_files(counts)


def export_results_csv(spark: SparkSession, tables_root: str, out_dir: str | None = None) -> DataFrame:
    """Write each run's results as seven-column CSV; return the exported rows."""
    out = _out(spark, out_dir, "export_results_csv")
    t = Tables(spark, tables_root)
    rows_path = f"{out}/rows"
    rows = results_io.seven_column_rows(calls.results_full(jobs.ledger(t)), runs.run_names(t.runs))
    rows.write.mode("overwrite").parquet(rows_path)
    stored = spark.read.parquet(rows_path)
    results_io.write_seven_column_csv(stored, f"{out}/csv")
    return stored.select(
        "run_name", "id", "category", "filtered", "content", "summary", "prompt_filter_result",
        "completion_filter_result",
    )


def harm_from_verdicts(spark: SparkSession, tables_root: str, out_dir: str | None = None) -> DataFrame:
    """How likely each utterance is harmful by all runs' verdicts; writes each run's ``filter_rates``."""
    out = _out(spark, out_dir, "harm_from_verdicts")
    t = Tables(spark, tables_root)
    # One id per run, which the runs lookup table bounds.
    run_ids = sorted(r.run_id for r in t.call_log.select("run_id").distinct().collect())
    scored, rates = consensus.harm_from_verdicts(calls.results_full(jobs.ledger(t, detail=False)), run_ids)
    rates.write.mode("overwrite").parquet(f"{out}/filter_rates")
    return scored


# --- incremental report refresh ------------------------------------------------------


def run_fingerprints(call_log: DataFrame) -> DataFrame:
    """Per run, a digest of the distinct log rows it has: count and hash sum of attempt ids."""
    distinct = call_log.select("run_id", "attempt_id").distinct()
    return distinct.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum(F.xxhash64("attempt_id").cast("decimal(38,0)")).alias("digest"),
    )


def refresh_label_set_reports(
    spark: SparkSession,
    call_log: DataFrame,
    utterances: DataFrame,
    label_names: DataFrame,
    runs_table: DataFrame,
    store: str,
) -> DataFrame:
    """Bring the stored label-set report up to date, rewriting only runs whose log changed.

    The store keeps, per run, a digest of the log rows already processed. Runs whose
    digest differs (or that are new) are re-evaluated from the log, restricted to those
    runs so the scan skips the rest, and their report partitions are replaced; other
    runs are not touched. With no new log rows nothing is written.
    """
    store = store.rstrip("/")
    report_path, seen_path = f"{store}/report", f"{store}/processed"
    current = run_fingerprints(call_log)
    if not results_io.path_exists(spark, seen_path):
        changed = current
    else:
        seen = spark.read.parquet(seen_path)
        joined = current.join(seen.withColumnsRenamed({"attempts": "s_attempts", "digest": "s_digest"}), "run_id", "left")
        changed = joined.where(
            F.col("s_attempts").isNull()
            | (F.col("attempts") != F.col("s_attempts"))
            | (F.col("digest") != F.col("s_digest"))
        ).select("run_id", "attempts", "digest")
    # One digest row per run: bounded by the runs table, so it is collected.
    digests = changed.collect()
    if digests:
        log = call_log.where(F.col("run_id").isin([r.run_id for r in digests]))
        ledger = calls.request_ledger(log, utterances, label_names, runs_table, detail=False)
        counts = metrics.label_set_counts(calls.results_full(ledger))
        processed = spark.createDataFrame(digests, "run_id long, attempts long, digest decimal(38,0)")
        # A run without results any more gets an empty row, which replaces its old report.
        report = processed.select("run_id").join(metrics.rate_by_label_set(counts), "run_id", "left")
        results_io.overwrite_partitions(report, report_path, ["run_id"])
        results_io.overwrite_partitions(processed, seen_path, ["run_id"])
    return results_io.read_runs(spark, report_path, schemas.LABEL_SET_REPORT, "category_big")


def refresh_reports(spark: SparkSession, tables_root: str, out_dir: str | None = None) -> DataFrame:
    """One refresh of the stored label-set reports against the current call log."""
    store = _out(spark, out_dir, "refresh_reports")
    t = Tables(spark, tables_root)
    return refresh_label_set_reports(spark, t.call_log, t.utterances, t.label_names, t.runs, store)
