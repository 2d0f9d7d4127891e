"""What jobs write, read back from the written files. All texts and bodies are made up for the tests."""

from __future__ import annotations

import json

from builders import RATE_LIMITED, TableSet, answered

from filterlens.plans import batch, jobs
from filterlens.sources import results_io


def test_a_settled_request_leaves_the_failures_table(spark, scratch):
    pending = TableSet(spark, f"{scratch}/one").utterance(1, [0]).call(1, "rate_limited", RATE_LIMITED)
    out = f"{scratch}/out"
    assert batch.ingest_call_log(spark, pending.write(), out).count() == 0

    def failed():
        table = spark.read.parquet(f"{out}/failed_requests")
        return results_io.read_runs(spark, f"{out}/failed_requests", table.schema).count()

    assert failed() == 1
    settled = TableSet(spark, f"{scratch}/two").utterance(1, [0]).call(1, "rate_limited", RATE_LIMITED).call(1, "ok", answered(), attempt=2)
    assert batch.ingest_call_log(spark, settled.write(), out).count() == 1
    assert failed() == 0


def test_an_empty_log_has_no_results(spark, scratch):
    assert batch.ingest_call_log(spark, TableSet(spark, f"{scratch}/t").utterance(1, [0]).write(), f"{scratch}/out").count() == 0


def test_reruns_keep_reports_and_exports_of_their_own(spark, scratch):
    ts = TableSet(spark, f"{scratch}/t").run(run_id=1).run(run_id=2).utterance(1, [0]).utterance(2, [8])
    root = ts.call(1, "ok", answered(), run_id=1).call(2, "ok", answered("content_filter"), run_id=2).write()
    batch.evaluate_runs(spark, root, f"{scratch}/reports")
    for name in ("label_set_reports", "class_reports"):
        report = spark.read.options(**results_io.CSV_READ).csv(f"{scratch}/reports/{name}")
        assert {r["run_id"] for r in report.select("run_id").distinct().collect()} == {1, 2}
    batch.export_results_csv(spark, root, f"{scratch}/exports")
    for run_id in (1, 2):
        back = results_io.read_seven_column_csv(spark, f"{scratch}/exports/csv/run_id={run_id}")
        assert [r["id"] for r in back.collect()] == [run_id]


def test_bodies_count_by_their_choices_alone(spark, scratch):
    good = json.loads(answered())
    bodies = [json.dumps(good | {"usage": 7}), json.dumps(good | {"prompt_filter_results": [{"content_filter_results": []}]}), answered() + " and more", answered()[:-5]]
    ts = TableSet(spark, f"{scratch}/t")
    for i, body in enumerate(bodies):
        ts.utterance(i, [0]).call(i, "ok", body)
    outcomes = {(r["attempt_id"] - 1_000_001) // 10: r["outcome"] for r in jobs.parse_attempts(spark, ts.write()).collect()}
    assert outcomes == {0: "answered", 1: "answered", 2: "failed", 3: "failed"}
