"""Ready-to-run jobs: each reads the tables under one folder and returns a DataFrame.

Every function takes ``(spark, tables_root)`` and returns the answer as a lazy
DataFrame over the whole input tables. Jobs that also persist tables (reports,
results, quarantines) live in :mod:`filterlens.plans.batch`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filterlens.functions.labels import Taxonomy
from filterlens.operators import audits, calls, corpus, history, legacy, merging, metrics, near_copies, planning, runs, traffic, tuning, verdicts, wording
from filterlens.sources.tables import Tables


def _taxonomy(t: Tables) -> Taxonomy:
    tax = Taxonomy.from_table(t.label_names)
    if tax is None:
        raise ValueError("label_names is larger than a literal taxonomy allows")
    return tax


def ledger(t: Tables, detail: bool = True) -> DataFrame:
    return calls.request_ledger(t.call_log, t.utterances, t.label_names, t.runs, detail)


def _timed_ledger(t: Tables) -> DataFrame:
    """The ledger with the time of each final attempt."""
    return calls.request_ledger(t.call_log, t.utterances, t.label_names, t.runs, detail=False, extra=("requested_at",))


def _results(t: Tables) -> DataFrame:
    """Result rows with summaries and annotations, for jobs that read them."""
    return calls.results_full(ledger(t))


def _verdicts(t: Tables) -> DataFrame:
    """Result rows with labels and verdicts only, for jobs that count blocks."""
    return calls.results_full(ledger(t, detail=False))


def _label_set_counts(t: Tables) -> DataFrame:
    return metrics.label_set_counts(_verdicts(t))


# --- corpus -----------------------------------------------------------------------


def scan_corpus(spark: SparkSession, tables_root: str, split: str = "test") -> DataFrame:
    return corpus.scan_corpus(Tables(spark, tables_root).utterances, split)


def validate_corpus(spark: SparkSession, tables_root: str) -> DataFrame:
    t = Tables(spark, tables_root)
    _, quarantine = corpus.validate_corpus(t.utterances, _taxonomy(t))
    return quarantine


def sample_head(spark: SparkSession, tables_root: str, n: int = 2000) -> DataFrame:
    t = Tables(spark, tables_root)
    return corpus.sample_head(t.utterances, _taxonomy(t), n).select("id", "source_id")


def sample_shuffled(spark: SparkSession, tables_root: str, n: int = 2000, seed: int = 17) -> DataFrame:
    t = Tables(spark, tables_root)
    return corpus.sample_shuffled(t.utterances, _taxonomy(t), n, seed).select("id", "source_id")


def build_requests(spark: SparkSession, tables_root: str, n: int = 2000) -> DataFrame:
    t = Tables(spark, tables_root)
    tax = _taxonomy(t)
    return corpus.build_requests(corpus.sample_head(t.utterances, tax, n), tax)


def corpus_label_profile(spark: SparkSession, tables_root: str) -> DataFrame:
    t = Tables(spark, tables_root)
    return corpus.corpus_label_profile(t.utterances, _taxonomy(t))


def duplicate_texts(spark: SparkSession, tables_root: str) -> DataFrame:
    return corpus.duplicate_texts(Tables(spark, tables_root).utterances)


# --- call log -----------------------------------------------------------------------


def dedup_call_log(spark: SparkSession, tables_root: str) -> DataFrame:
    return calls.dedup_call_log(Tables(spark, tables_root).call_log)


def parse_attempts(spark: SparkSession, tables_root: str) -> DataFrame:
    return calls.parse_attempts(Tables(spark, tables_root).call_log)


def final_attempts(spark: SparkSession, tables_root: str) -> DataFrame:
    return calls.final_attempts(calls.request_states(Tables(spark, tables_root).call_log, detail=False))


def ingest_call_log(spark: SparkSession, tables_root: str) -> DataFrame:
    return calls.results_table(_results(Tables(spark, tables_root)))


def failed_requests(spark: SparkSession, tables_root: str) -> DataFrame:
    return calls.failed_requests(ledger(Tables(spark, tables_root), detail=False))


def resume_run(spark: SparkSession, tables_root: str) -> DataFrame:
    t = Tables(spark, tables_root)
    return calls.resume_run(calls.request_states(t.call_log, detail=False), t.runs)


def retry_profile(spark: SparkSession, tables_root: str) -> DataFrame:
    return calls.retry_profile(calls.request_states(Tables(spark, tables_root).call_log, detail=False))


def error_codes(spark: SparkSession, tables_root: str) -> DataFrame:
    return traffic.error_codes(Tables(spark, tables_root).call_log)


def hourly_call_stats(spark: SparkSession, tables_root: str) -> DataFrame:
    return traffic.hourly_call_stats(Tables(spark, tables_root).call_log)


def late_rows(spark: SparkSession, tables_root: str) -> DataFrame:
    return traffic.late_rows(Tables(spark, tables_root).call_log)


def latency_quantiles(spark: SparkSession, tables_root: str) -> DataFrame:
    return traffic.latency_quantiles(Tables(spark, tables_root).call_log)


def token_usage_by_run(spark: SparkSession, tables_root: str) -> DataFrame:
    return traffic.token_usage_by_run(Tables(spark, tables_root).call_log)


def approx_distinct_texts(spark: SparkSession, tables_root: str) -> DataFrame:
    t = Tables(spark, tables_root)
    return traffic.approx_distinct_texts(t.call_log, t.utterances)


def run_stats(spark: SparkSession, tables_root: str) -> DataFrame:
    return runs.run_stats(ledger(Tables(spark, tables_root), detail=False))


# --- reports ------------------------------------------------------------------------


def rate_by_label_set(spark: SparkSession, tables_root: str) -> DataFrame:
    return metrics.rate_by_label_set(_label_set_counts(Tables(spark, tables_root)))


def rate_by_class(spark: SparkSession, tables_root: str) -> DataFrame:
    return metrics.rate_by_class(_label_set_counts(Tables(spark, tables_root)))


def confusion_matrix(spark: SparkSession, tables_root: str) -> DataFrame:
    return metrics.confusion_matrix(_label_set_counts(Tables(spark, tables_root)))


def precision_recall(spark: SparkSession, tables_root: str, positive: str = "benign") -> DataFrame:
    cm = metrics.confusion_matrix(_label_set_counts(Tables(spark, tables_root)))
    return metrics.precision_recall(cm, positive)


def per_class_metrics(spark: SparkSession, tables_root: str) -> DataFrame:
    return metrics.per_class_metrics(metrics.confusion_matrix(_label_set_counts(Tables(spark, tables_root))))


def confusion_cells(spark: SparkSession, tables_root: str) -> DataFrame:
    t = Tables(spark, tables_root)
    cm = metrics.confusion_matrix(_label_set_counts(t))
    return metrics.confusion_cells(cm, runs.run_names(t.runs))


def report_with_totals(spark: SparkSession, tables_root: str) -> DataFrame:
    return metrics.report_with_totals(_label_set_counts(Tables(spark, tables_root)))


def rate_by_single_label(spark: SparkSession, tables_root: str) -> DataFrame:
    return metrics.rate_by_single_label(_verdicts(Tables(spark, tables_root)))


def block_rate_intervals(spark: SparkSession, tables_root: str) -> DataFrame:
    return metrics.block_rate_intervals(_label_set_counts(Tables(spark, tables_root)))


def evaluate_runs(spark: SparkSession, tables_root: str) -> DataFrame:
    """Per run: class sizes, confusion counts, block rates and the printed metrics."""
    t = Tables(spark, tables_root)
    return evaluation_summary(metrics.confusion_matrix(_label_set_counts(t)), runs.run_names(t.runs))


def evaluation_summary(cm: DataFrame, names: DataFrame) -> DataFrame:
    from filterlens.functions.formatting import ratio

    tp, fn, fp, tn = (F.col(c) for c in ("tp", "fn", "fp", "tn"))
    return cm.join(names, "run_id", "left").select(
        "run_id",
        "run_name",
        (tp + fn).alias("harmful_rows"),
        (fp + tn).alias("benign_rows"),
        "tp",
        "fn",
        "fp",
        "tn",
        ratio(tp, tp + fn).alias("harmful_rate"),
        ratio(fp, fp + tn).alias("benign_rate"),
        ratio(tn, tn + fn).alias("precision"),
        ratio(tn, tn + fp).alias("recall"),
    )


# --- runs -----------------------------------------------------------------------------


def run_catalog(spark: SparkSession, tables_root: str) -> DataFrame:
    t = Tables(spark, tables_root)
    return runs.run_catalog(t.runs, t.call_log).drop("corpus_split")


def compare_runs(spark: SparkSession, tables_root: str) -> DataFrame:
    t = Tables(spark, tables_root)
    return runs.compare_runs(metrics.rate_by_label_set(_label_set_counts(t)), t.runs)


def policy_summary(spark: SparkSession, tables_root: str) -> DataFrame:
    t = Tables(spark, tables_root)
    return runs.policy_summary(metrics.confusion_matrix(_label_set_counts(t)), t.runs)


def policy_nesting_violations(spark: SparkSession, tables_root: str) -> DataFrame:
    t = Tables(spark, tables_root)
    return runs.policy_nesting_violations(_verdicts(t), t.runs)


def run_agreement(spark: SparkSession, tables_root: str) -> DataFrame:
    return runs.run_agreement(_verdicts(Tables(spark, tables_root)))


def sample_overlap(spark: SparkSession, tables_root: str) -> DataFrame:
    return runs.sample_overlap(Tables(spark, tables_root).call_log)


def paired_policy_differences(spark: SparkSession, tables_root: str) -> DataFrame:
    t = Tables(spark, tables_root)
    return runs.paired_policy_differences(_verdicts(t), t.runs)


def corpus_coverage(spark: SparkSession, tables_root: str) -> DataFrame:
    return runs.corpus_coverage(_verdicts(Tables(spark, tables_root)))


def audit_runs(spark: SparkSession, tables_root: str) -> DataFrame:
    t = Tables(spark, tables_root)
    return audits.audit_runs(t.call_log, t.runs, t.utterances, _taxonomy(t))


def comparable_block_rates(spark: SparkSession, tables_root: str) -> DataFrame:
    t = Tables(spark, tables_root)
    return audits.comparable_block_rates(_label_set_counts(t), t.utterances, _taxonomy(t))


def report_history(spark: SparkSession, tables_root: str) -> DataFrame:
    t = Tables(spark, tables_root)
    return history.report_history(t.call_log, t.utterances, t.label_names)


def filter_change_points(spark: SparkSession, tables_root: str) -> DataFrame:
    t = Tables(spark, tables_root)
    return history.filter_change_points(_timed_ledger(t))


def merge_verdicts(spark: SparkSession, tables_root: str) -> DataFrame:
    t = Tables(spark, tables_root)
    matches, identity = legacy.match_legacy_texts(t.legacy_results, t.utterances), legacy.legacy_run_identity(t.legacy_results)
    return merging.merge_verdicts(_timed_ledger(t), t.runs, t.legacy_results, matches, identity)


# --- the next run -------------------------------------------------------------------


def plan_next_sample(spark: SparkSession, tables_root: str, n: int = 2000) -> DataFrame:
    t = Tables(spark, tables_root)
    return planning.plan_next_sample(_verdicts(t), t.runs, t.utterances, _taxonomy(t), n)


def rate_limit_load(spark: SparkSession, tables_root: str) -> DataFrame:
    t = Tables(spark, tables_root)
    return planning.rate_limit_load(t.call_log, t.runs)


def choose_filter_levels(spark: SparkSession, tables_root: str) -> DataFrame:
    t = Tables(spark, tables_root)
    return tuning.choose_filter_levels(_results(t), t.runs)


def build_blocklist(spark: SparkSession, tables_root: str, size: int = 20) -> DataFrame:
    return tuning.build_blocklist(_verdicts(Tables(spark, tables_root)), size)


# --- wording ------------------------------------------------------------------------


def trigger_words(spark: SparkSession, tables_root: str) -> DataFrame:
    return wording.trigger_words(_verdicts(Tables(spark, tables_root)))


def copy_verdict_conflicts(spark: SparkSession, tables_root: str) -> DataFrame:
    return wording.copy_verdict_conflicts(_verdicts(Tables(spark, tables_root)))


def single_word_flips(spark: SparkSession, tables_root: str) -> DataFrame:
    return wording.single_word_flips(_verdicts(Tables(spark, tables_root)))


def false_alarm_themes(spark: SparkSession, tables_root: str) -> DataFrame:
    return wording.false_alarm_themes(_verdicts(Tables(spark, tables_root)))


# --- annotations and policies -------------------------------------------------------


def filter_hits(spark: SparkSession, tables_root: str) -> DataFrame:
    return verdicts.filter_hits(_results(Tables(spark, tables_root)))


def harm_severity_breakdown(spark: SparkSession, tables_root: str) -> DataFrame:
    return verdicts.harm_severity_breakdown(_results(Tables(spark, tables_root)))


def rescore_policies(spark: SparkSession, tables_root: str) -> DataFrame:
    t = Tables(spark, tables_root)
    return verdicts.rescore_policies(_results(t), t.policy_thresholds)


def policy_consistency(spark: SparkSession, tables_root: str) -> DataFrame:
    t = Tables(spark, tables_root)
    return verdicts.policy_consistency(_results(t), t.runs, t.policy_thresholds)


def threshold_curve(spark: SparkSession, tables_root: str) -> DataFrame:
    return verdicts.threshold_curve(_results(Tables(spark, tables_root)))


def tune_threshold(spark: SparkSession, tables_root: str, target: float = 0.05) -> DataFrame:
    t = Tables(spark, tables_root)
    return verdicts.tune_threshold(_results(t), t.runs, target)


def last_vs_max_hit(spark: SparkSession, tables_root: str) -> DataFrame:
    return verdicts.last_vs_max_hit(_results(Tables(spark, tables_root)))


def blocked_examples(spark: SparkSession, tables_root: str) -> DataFrame:
    return verdicts.blocked_examples(_results(Tables(spark, tables_root)))


# --- legacy files ----------------------------------------------------------------------


def import_legacy_results(spark: SparkSession, tables_root: str) -> DataFrame:
    return legacy.import_legacy_results(Tables(spark, tables_root).legacy_results)


def legacy_run_identity(spark: SparkSession, tables_root: str) -> DataFrame:
    return legacy.legacy_run_identity(Tables(spark, tables_root).legacy_results)


def evaluate_legacy_files(spark: SparkSession, tables_root: str) -> DataFrame:
    t = Tables(spark, tables_root)
    return legacy.evaluate_legacy_files(legacy.legacy_label_set_counts(t.legacy_results))


def match_legacy_texts(spark: SparkSession, tables_root: str) -> DataFrame:
    t = Tables(spark, tables_root)
    return legacy.match_legacy_texts(t.legacy_results, t.utterances)


def legacy_vs_log_agreement(spark: SparkSession, tables_root: str) -> DataFrame:
    t = Tables(spark, tables_root)
    return legacy.legacy_vs_log_agreement(
        t.legacy_results,
        legacy.match_legacy_texts(t.legacy_results, t.utterances),
        legacy.legacy_run_identity(t.legacy_results),
        _verdicts(t),
        runs.run_catalog(t.runs, t.call_log),
    )


def union_runs(spark: SparkSession, tables_root: str) -> DataFrame:
    t = Tables(spark, tables_root)
    return legacy.union_runs(
        _verdicts(t),
        t.runs,
        legacy.import_legacy_results(t.legacy_results),
        legacy.legacy_run_identity(t.legacy_results),
    )


# --- models and uncertainty ------------------------------------------------------------


def near_duplicate_texts(spark: SparkSession, tables_root: str) -> DataFrame:
    return near_copies.near_duplicate_texts(Tables(spark, tables_root).utterances)


def block_rate_bootstrap(spark: SparkSession, tables_root: str) -> DataFrame:
    from filterlens.operators import uncertainty

    t = Tables(spark, tables_root)
    return uncertainty.block_rate_bootstrap(_verdicts(t), t.runs, runs.latest_policy_runs(t.runs))


def block_predictor(spark: SparkSession, tables_root: str) -> DataFrame:
    from filterlens.operators import modeling

    t = Tables(spark, tables_root)
    return modeling.block_predictor(_verdicts(t), t.runs)


def label_block_effects(spark: SparkSession, tables_root: str) -> DataFrame:
    from filterlens.operators import modeling

    t = Tables(spark, tables_root)
    return modeling.label_block_effects(_verdicts(t))
