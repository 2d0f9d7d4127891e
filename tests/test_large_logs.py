"""Plans that must not get heavier than the call log does; all rows are made up."""

from __future__ import annotations

import pytest

from builders import TableSet, answered
from filterlens.operators import calls
from filterlens.plans import jobs
from filterlens.sources.tables import Tables


@pytest.fixture
def root(spark, scratch) -> str:
    ts = TableSet(spark, scratch)
    for sid in range(100):
        ts.utterance(sid, [sid % 9], text=f"단어{sid % 13} 문장 {sid % 7}")
        ts.call(sid, "ok", answered("content_filter" if sid % 3 else "stop"))
    return ts.write()


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [jobs.policy_consistency, jobs.rescore_policies, jobs.threshold_curve, jobs.tune_threshold, jobs.choose_filter_levels])
def test_the_corpus_is_not_sent_to_every_task(spark, root, job):
    assert "ShuffledHashJoin [source_id" in plan_of(job(spark, root))


def test_a_body_is_checked_once(spark, root):
    parsed = calls.parsed_calls(Tables(spark, root).call_log)
    assert plan_of(parsed).count("lengthOfJsonArray") == 1


@pytest.mark.parametrize("job", [jobs.single_word_flips, jobs.block_predictor])
def test_jobs_that_read_results_again_do_not_parse_the_log_again(spark, root, job):
    files = job(spark, root).inputFiles()
    assert files and not any("call_log" in f for f in files)
