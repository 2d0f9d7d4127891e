"""Each job against an independent DuckDB statement of the same query, on clean and dirty tables."""

from __future__ import annotations

import pytest

import compare
from filterlens.operators import analysis_sql, calls_sql, corpus_sql, legacy_sql, reports_sql
from filterlens.plans import batch, jobs

CHECKED = [
    ("parse_attempts", calls_sql.PARSE_ATTEMPTS_SQL),
    ("final_attempts", calls_sql.FINAL_ATTEMPTS_SQL),
    ("ingest_call_log", calls_sql.INGEST_CALL_LOG_SQL),
    ("failed_requests", calls_sql.FAILED_REQUESTS_SQL),
    ("rate_by_label_set", calls_sql.RATE_BY_LABEL_SET_SQL),
    ("rate_by_class", calls_sql.RATE_BY_CLASS_SQL),
    ("confusion_matrix", calls_sql.CONFUSION_MATRIX_SQL),
    ("hourly_call_stats", calls_sql.HOURLY_CALL_STATS_SQL),
    ("late_rows", calls_sql.LATE_ROWS_SQL),
    ("resume_run", calls_sql.RESUME_RUN_SQL),
    ("run_catalog", calls_sql.RUN_CATALOG_SQL),
    ("error_codes", calls_sql.ERROR_CODES_SQL),
    ("token_usage_by_run", calls_sql.TOKEN_USAGE_BY_RUN_SQL),
    ("run_stats", calls_sql.RUN_STATS_SQL),
    ("dedup_call_log", calls_sql.DEDUP_CALL_LOG_SQL),
    ("policy_consistency", reports_sql.POLICY_CONSISTENCY_SQL),
    ("union_runs", legacy_sql.UNION_RUNS_SQL),
    ("filter_hits", reports_sql.FILTER_HITS_SQL),
    ("harm_severity_breakdown", reports_sql.HARM_SEVERITY_BREAKDOWN_SQL),
    ("rescore_policies", reports_sql.RESCORE_POLICIES_SQL),
    ("threshold_curve", reports_sql.THRESHOLD_CURVE_SQL),
    ("blocked_examples", reports_sql.BLOCKED_EXAMPLES_SQL),
    ("rate_by_single_label", reports_sql.RATE_BY_SINGLE_LABEL_SQL),
    ("per_class_metrics", reports_sql.PER_CLASS_METRICS_SQL),
    ("precision_recall", reports_sql.PRECISION_RECALL_SQL),
    ("confusion_cells", reports_sql.CONFUSION_CELLS_SQL),
    ("report_with_totals", reports_sql.REPORT_WITH_TOTALS_SQL),
    ("block_rate_intervals", reports_sql.BLOCK_RATE_INTERVALS_SQL),
    ("compare_runs", reports_sql.COMPARE_RUNS_SQL),
    ("policy_summary", reports_sql.POLICY_SUMMARY_SQL),
    ("policy_nesting_violations", reports_sql.POLICY_NESTING_VIOLATIONS_SQL),
    ("run_agreement", reports_sql.RUN_AGREEMENT_SQL),
    ("sample_overlap", reports_sql.SAMPLE_OVERLAP_SQL),
    ("corpus_coverage", reports_sql.CORPUS_COVERAGE_SQL),
    ("retry_profile", reports_sql.RETRY_PROFILE_SQL),
    ("evaluate_runs", reports_sql.EVALUATE_RUNS_SQL),
    ("tune_threshold", reports_sql.TUNE_THRESHOLD_SQL),
    ("last_vs_max_hit", reports_sql.LAST_VS_MAX_HIT_SQL),
    ("scan_corpus", corpus_sql.SCAN_CORPUS_SQL),
    ("validate_corpus", corpus_sql.VALIDATE_CORPUS_SQL),
    ("sample_head", corpus_sql.SAMPLE_HEAD_SQL),
    ("corpus_label_profile", corpus_sql.CORPUS_LABEL_PROFILE_SQL),
    ("duplicate_texts", corpus_sql.DUPLICATE_TEXTS_SQL),
    ("build_requests", corpus_sql.BUILD_REQUESTS_SQL),
    ("legacy_run_identity", legacy_sql.LEGACY_RUN_IDENTITY_SQL),
    ("evaluate_legacy_files", legacy_sql.EVALUATE_LEGACY_FILES_SQL),
    ("match_legacy_texts", legacy_sql.MATCH_LEGACY_TEXTS_SQL),
    ("import_legacy_results", legacy_sql.IMPORT_LEGACY_RESULTS_SQL),
    ("legacy_vs_log_agreement", legacy_sql.LEGACY_VS_LOG_AGREEMENT_SQL),
    ("filter_change_points", analysis_sql.FILTER_CHANGE_POINTS_SQL),
    ("report_history", analysis_sql.REPORT_HISTORY_SQL),
    ("audit_runs", analysis_sql.AUDIT_RUNS_SQL),
    ("trigger_words", analysis_sql.TRIGGER_WORDS_SQL),
    ("comparable_block_rates", analysis_sql.COMPARABLE_BLOCK_RATES_SQL),
    ("copy_verdict_conflicts", analysis_sql.COPY_VERDICT_CONFLICTS_SQL),
    ("rate_limit_load", analysis_sql.RATE_LIMIT_LOAD_SQL),
    ("plan_next_sample", analysis_sql.PLAN_NEXT_SAMPLE_SQL),
    ("choose_filter_levels", analysis_sql.CHOOSE_FILTER_LEVELS_SQL),
    ("merge_verdicts", analysis_sql.MERGE_VERDICTS_SQL),
    ("single_word_flips", analysis_sql.SINGLE_WORD_FLIPS_SQL),
]


# Jobs that write tables; they run with a scratch output folder.
WRITING = [
    ("export_results_csv", reports_sql.EXPORT_RESULTS_CSV_SQL),
    ("refresh_reports", calls_sql.RATE_BY_LABEL_SET_SQL),
    ("ingest_call_log", calls_sql.INGEST_CALL_LOG_SQL),
    ("evaluate_runs", reports_sql.EVALUATE_RUNS_SQL),
    ("evaluate_legacy_files", legacy_sql.EVALUATE_LEGACY_FILES_SQL),
    ("validate_corpus", corpus_sql.VALIDATE_CORPUS_SQL),
]


def _check(df, root, sql):
    columns = df.columns
    got = compare.rows_of_spark(df, columns)
    want = compare.rows_of_duck(compare.duck(root), sql, columns)
    only_spark, only_sql = compare.diff(got, want)
    assert not only_spark and not only_sql, (only_spark, only_sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", WRITING, ids=[c[0] for c in WRITING])
def test_writing_job_matches_sql(spark, data_dir, scratch, scale, name, sql):
    root = f"{data_dir}/{scale}"
    _check(getattr(batch, name)(spark, root, out_dir=scratch), root, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CHECKED, ids=[c[0] for c in CHECKED])
def test_job_matches_sql(spark, data_dir, scale, name, sql):
    root = f"{data_dir}/{scale}"
    df = getattr(jobs, name)(spark, root)
    columns = df.columns
    got = compare.rows_of_spark(df, columns)
    want = compare.rows_of_duck(compare.duck(root), sql, columns)
    only_spark, only_sql = compare.diff(got, want)
    assert not only_spark and not only_sql, (only_spark, only_sql)
