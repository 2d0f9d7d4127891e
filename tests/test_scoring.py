"""Batch scoring and retry rounds with a scorer that always answers (made up for the tests)."""

from __future__ import annotations

import os

from builders import RATE_LIMITED, TableSet, answered
from filterlens.operators import inference
from filterlens.plans import benchmark
from filterlens.sources.tables import Tables

# Never sleeps, so back-off and pacing cost no test time.
NO_WAIT = inference.Clock(sleep=lambda seconds: None)
NO_PACING = inference.Pacing(min_interval_s=0.0, backoff_step_s=0.0)


def always_answers():
    body = answered(content="made-up summary")

    def make():
        def score(request: dict):
            return "ok", 200, body

        return score

    return make


def test_retry_resumes_each_owed_request_once_per_run(spark, scratch):
    ts = TableSet(spark, os.path.join(scratch, "tables"))
    ts.run(run_id=1, max_retries=3).run(run_id=2, policy="high", max_retries=3)
    ts.utterance(1, [8]).utterance(2, [3]).utterance(3, [8])
    # Utterance 1 is owed in both runs under different request ids; 2 only in run 1.
    ts.call(1, "rate_limited", RATE_LIMITED, run_id=1, request_id=101)
    ts.call(1, "rate_limited", RATE_LIMITED, run_id=2, request_id=201)
    ts.call(1, "rate_limited", RATE_LIMITED, attempt=2, run_id=2, request_id=201)
    ts.call(2, "rate_limited", RATE_LIMITED, run_id=1, request_id=102)
    ts.call(3, "ok", answered(), run_id=1, request_id=103)
    t = Tables(spark, ts.write())
    out = os.path.join(scratch, "retry")

    final = benchmark.retry_failed(
        spark, t.call_log, t.utterances, t.label_names, t.runs, always_answers(), out,
        concurrency=2, pacing=NO_PACING, clock=NO_WAIT,
    )

    new = sorted(
        (r.run_id, r.source_id, r.request_id, r.attempt, r.status)
        for r in spark.read.parquet(f"{out}/retries").collect()
    )
    assert new == [(1, 1, 101, 2, "ok"), (1, 2, 102, 2, "ok"), (2, 1, 201, 3, "ok")]
    settled = sorted((r.run_id, r.source_id, r.request_id, r.attempts, r.settled) for r in final.collect())
    assert settled == [(1, 1, 101, 2, True), (1, 2, 102, 2, True), (2, 1, 201, 3, True)]
