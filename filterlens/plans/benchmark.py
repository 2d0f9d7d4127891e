"""Whole benchmark runs: sample, prompt, score, log, ingest, evaluate.

A run configuration is a row of the runs table (deployment, policy, sampling,
decoding parameters, retry budget). Scoring makes paid calls, so every scoring step
writes its attempts to Parquet exactly once and everything after reads that table;
nothing downstream can trigger the calls again. Attempts are logged in the call-log
schema, so ingest and evaluation are the same jobs that read logged runs.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filterlens.functions.formatting import normalised_model
from filterlens.functions.labels import Taxonomy
from filterlens.operators import calls, corpus, inference, metrics, runs
from filterlens.operators.lookups import join_lookup
from filterlens.plans import batch, jobs
from filterlens.sources import results_io
from filterlens.sources.tables import Tables

# Columns of a runs row that travel with each request to the scorer.
CONFIG_COLUMNS = (
    "run_id", "model", "model_version", "policy", "api_version", "max_retries",
    "temperature", "max_tokens", "presence_penalty",
)


def run_configs(runs_table: DataFrame, run_ids: list[int]) -> list[dict]:
    """The configurations of the given runs; the runs table is small, so they are collected."""
    rows = runs_table.where(F.col("run_id").isin(run_ids)).collect()
    found = {r.run_id: r.asDict() for r in rows}
    missing = [r for r in run_ids if r not in found]
    if missing:
        raise ValueError(f"unknown run ids: {missing}")
    return [found[r] for r in run_ids]


def sample_for(utterances: DataFrame, taxonomy: Taxonomy, config: dict, n: int, debug_n: int) -> DataFrame:
    """The sample a configuration asks for: debug head, seeded shuffle, or head."""
    split = config["corpus_split"]
    if config.get("is_debug"):
        return corpus.sample_head(utterances, taxonomy, debug_n, split)
    if config.get("is_random"):
        return corpus.sample_shuffled(utterances, taxonomy, n, int(config.get("sample_seed") or 0), split)
    return corpus.sample_head(utterances, taxonomy, n, split)


def requests_for(sample: DataFrame, taxonomy: Taxonomy, configs: list[dict], system_message: str | None = None) -> DataFrame:
    """Chat requests of a sample under each configuration (same sample for all)."""
    base = corpus.chat_messages(corpus.build_requests(sample, taxonomy), system_message).drop(
        "temperature", "max_tokens", "presence_penalty"
    )
    return inference.with_run_config(base, [{k: c[k] for k in CONFIG_COLUMNS} for c in configs])


def score_and_log(requests: DataFrame, factory, path: str, concurrency: int, pacing, clock) -> DataFrame:
    """Score once, write the attempts (partitioned by run), and return the written log."""
    attempts = inference.score_requests(requests, factory, concurrency, pacing, clock)
    results_io.overwrite_partitions(attempts, path, ["run_id"])
    return jobs_log(requests.sparkSession, path)


def jobs_log(spark: SparkSession, path: str) -> DataFrame:
    from filterlens import schemas

    return spark.read.parquet(path).select(*[f.name for f in schemas.CALL_LOG.fields])


def run_benchmark(
    spark: SparkSession,
    tables_root: str,
    run_id: int,
    factory,
    out_dir: str,
    n: int = 2000,
    debug_n: int = 15,
    concurrency: int = 8,
    pacing: inference.Pacing = inference.Pacing(),
    clock: inference.Clock = inference.Clock(),
    system_message: str | None = None,
) -> DataFrame:
    """One benchmark run end to end; returns its evaluation summary.

    Writes ``call_log`` (every attempt), ``results`` and ``failed_requests`` (by run),
    the label-set and class reports, under ``out_dir``.
    """
    out = out_dir.rstrip("/")
    t = Tables(spark, tables_root)
    taxonomy = jobs._taxonomy(t)
    (config,) = run_configs(t.runs, [run_id])
    sample = sample_for(t.utterances, taxonomy, config, n, debug_n)
    log = score_and_log(requests_for(sample, taxonomy, [config], system_message), factory, f"{out}/call_log", concurrency, pacing, clock)
    results_path, _ = batch.ingest_results(spark, log, t.utterances, t.label_names, t.runs, out)
    results = batch.read_results(spark, results_path).where(F.col("run_id") == run_id)
    counts = metrics.label_set_counts(results)
    names = runs.run_names(t.runs)
    label_sets, classes = batch._reports(counts, names)
    batch.write_reports(label_sets, classes, out)
    return jobs.evaluation_summary(metrics.confusion_matrix(counts), names)


def sweep_configs(
    spark: SparkSession,
    tables_root: str,
    run_ids: list[int],
    factory,
    out_dir: str,
    n: int = 2000,
    concurrency: int = 8,
    pacing: inference.Pacing = inference.Pacing(),
    clock: inference.Clock = inference.Clock(),
    system_message: str | None = None,
) -> DataFrame:
    """The same head sample scored under several configurations in one job.

    Returns the blocked count and rate of every label set under each configuration, one
    row per run, so that equal policies and runs without one stay apart.
    """
    out = out_dir.rstrip("/")
    t = Tables(spark, tables_root)
    taxonomy = jobs._taxonomy(t)
    configs = run_configs(t.runs, run_ids)
    split = configs[0]["corpus_split"]
    sample = corpus.sample_head(t.utterances, taxonomy, n, split)
    log = score_and_log(requests_for(sample, taxonomy, configs, system_message), factory, f"{out}/call_log", concurrency, pacing, clock)
    results_path, _ = batch.ingest_results(spark, log, t.utterances, t.label_names, t.runs, out)
    results = batch.read_results(spark, results_path).where(F.col("run_id").isin(run_ids))
    report = metrics.rate_by_label_set(metrics.label_set_counts(results))
    deployed = t.runs.select("run_id", normalised_model(F.col("model")).alias("model"), "model_version", "policy")
    rates = join_lookup(report, deployed, "run_id")
    return rates.select("category_big", "category", "run_id", "model", "model_version", "policy", "filtered_count", "filtered_mean")


def retry_failed(
    spark: SparkSession,
    call_log: DataFrame,
    utterances: DataFrame,
    label_names: DataFrame,
    runs_table: DataFrame,
    factory,
    out_dir: str,
    concurrency: int = 8,
    pacing: inference.Pacing = inference.Pacing(),
    clock: inference.Clock = inference.Clock(),
    system_message: str | None = None,
) -> DataFrame:
    """Re-score requests that have only rate-limited attempts and retries left.

    Each round finds the owed requests in the log plus every attempt made so far,
    resumes each at its next attempt number no earlier than its back-off allows, and
    appends the new attempts to ``<out_dir>/retries`` (one partition per round).
    Rounds stop when nothing is owed, which the runs' retry limits ensure. Requests whose
    utterance is missing or has no text or no usable label can't be sent and are listed in
    ``<out_dir>/unsendable``. Returns the final state of every request that
    was retried.
    """
    out = out_dir.rstrip("/")
    taxonomy = Taxonomy.from_table(label_names)
    retried = None
    log = call_log
    for round_no in count():
        owed = calls.resume_run(calls.request_states(log, detail=False), runs_table)
        owed = owed.join(utterances.select("source_id", "text", "label"), "source_id", "left")
        sendable = F.coalesce(taxonomy.valid(F.col("label")) & F.col("text").isNotNull(), F.lit(False))
        if round_no == 0:
            owed.where(~sendable).select("run_id", "request_id", "source_id").write.mode("overwrite").parquet(f"{out}/unsendable")
        owed = owed.where(sendable)
        owed_path = f"{out}/owed/round={round_no}"
        owed.write.mode("overwrite").parquet(owed_path)
        owed = spark.read.parquet(owed_path)
        if owed.limit(1).count() == 0:
            break
        # One request per owed (run, utterance): an utterance may be owed in several runs,
        # so the run and its resume point travel with each request.
        resumable = owed.withColumnsRenamed({"request_id": "id", "next_attempt": "first_attempt"}).withColumn(
            "not_before",
            F.timestamp_micros(F.unix_micros("last_requested_at") + F.col("wait_s") * 1_000_000),
        )
        base = corpus.chat_messages(
            corpus.build_requests(resumable, taxonomy, keep=("run_id", "first_attempt", "not_before")), system_message
        )
        configs = runs_table.select(*[c for c in CONFIG_COLUMNS if c not in ("temperature", "max_tokens", "presence_penalty")])
        requests = join_lookup(base.drop("temperature", "max_tokens", "presence_penalty"), configs, "run_id")
        new = inference.score_requests(requests, factory, concurrency, pacing, clock)
        new.write.mode("overwrite").parquet(f"{out}/retries/round={round_no}")
        written = spark.read.parquet(f"{out}/retries/round={round_no}").select(*call_log.columns)
        log = log.unionByName(written)
        keys = written.select("run_id", "source_id").distinct()
        retried = keys if retried is None else retried.unionByName(keys).distinct()
    if retried is None:
        return calls.final_attempts(calls.request_states(call_log, detail=False)).limit(0)
    return calls.final_attempts(calls.request_states(log, detail=False)).join(retried, ["run_id", "source_id"], "left_semi")
