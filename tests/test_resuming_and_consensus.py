"""Resumed scoring, harm estimates, themes and stale reports on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import os
from math import prod

import pytest
from pyspark.sql import functions as F

from builders import RATE_LIMITED, T0, TableSet, answered
from filterlens.operators import calls, consensus, corpus, inference, tuning, wording
from filterlens.plans import batch, benchmark, jobs, resumable
from filterlens.sources.tables import Tables
from filterlens.streaming import results as streams

NO_WAIT = inference.Clock(sleep=lambda seconds: None)
NO_PACING = inference.Pacing(min_interval_s=0.0, backoff_step_s=0.0)


def limited_at_first(log_dir: str):
    """Rate-limits the first ``source_id % 4`` calls of a request, and notes every call in a file of its own."""
    answer = answered()

    def make():
        def score(request: dict):
            name = f"{request['source_id']}-{request['attempt']}"
            with open(f"{log_dir}/{name}", "a") as f:
                f.write("called\n")
            if request["attempt"] <= request["source_id"] % 4:
                return "rate_limited", 429, RATE_LIMITED
            return ("error", 500, None) if request["source_id"] % 5 == 0 else ("ok", 200, answer)

        return score

    return make


@pytest.mark.parametrize("slices_before_stop", [1, 3])
def test_a_stopped_run_ends_as_if_it_never_stopped(spark, scratch, slices_before_stop):
    ts = TableSet(spark, f"{scratch}/tables").run(run_id=1, max_retries=2)
    for i in range(1, 21):
        ts.utterance(i, [8])
    t = Tables(spark, ts.write())
    taxonomy = jobs._taxonomy(t)
    requests = benchmark.requests_for(corpus.sample_head(t.utterances, taxonomy), taxonomy, benchmark.run_configs(t.runs, [1]))

    def score(name, stop_after=None):
        os.makedirs(f"{scratch}/{name}-calls", exist_ok=True)
        slices = resumable.score_in_slices(requests, limited_at_first(f"{scratch}/{name}-calls"), f"{scratch}/{name}", slice_rows=8, concurrency=2, pacing=NO_PACING, clock=NO_WAIT)
        for number in slices:
            if number + 1 == stop_after:
                break
        return resumable.saved_calls(spark, f"{scratch}/{name}")

    assert score("stopped", slices_before_stop).count() < 20 * slices_before_stop
    report = {r["source_id"]: r for r in resumable.resumption_report(requests, score("stopped")).collect()}
    whole = {r["source_id"]: r for r in resumable.request_progress(score("whole")).collect()}
    assert set(report) == set(whole) == set(range(1, 21))
    assert {r["done_before_stop"] for r in report.values()} == {True, False}
    for i, r in report.items():
        assert r["outcome"] == whole[i]["outcome"] and r["calls_before"] + r["calls_after"] == whole[i]["calls"] == min(i % 4 + 1, 3)
        assert (r["calls_after"] == 0) == r["done_before_stop"]
    # Every call was made once, and starting again makes none.
    score("stopped")
    made = os.listdir(f"{scratch}/stopped-calls")
    assert len(made) == sum(r["calls"] for r in whole.values())
    assert all(os.path.getsize(f"{scratch}/stopped-calls/{name}") == len("called\n") for name in made)


def test_harm_estimate_equals_direct_calculation(spark):
    verdicts = [(i, run, (i * 7 + run * 3) % 5 < 2 + run % 2) for i in range(60) for run in range(5) if (i + run) % 3]
    rows = [(i, run, f, ["Age" if i % 2 else "Not Hate Speech"]) for i, run, f in verdicts]
    results = spark.createDataFrame(rows, "source_id long, run_id long, filtered boolean, category array<string>")
    scored, rates = consensus.harm_from_verdicts(results, [0, 1, 2, 3, 4, 9], rounds=6)

    by_text = {i: [(run, f) for j, run, f in verdicts if j == i] for i, _, _ in verdicts}
    p = {i: sum(f for _, f in v) / len(v) for i, v in by_text.items()}
    for _ in range(6):
        prior = sum(p.values()) / len(p)
        hit, alarm = {}, {}
        for run in range(5):
            mine = [(i, f) for i, r, f in verdicts if r == run]
            hit[run] = (sum(p[i] for i, f in mine if f) + 1) / (sum(p[i] for i, _ in mine) + 2)
            alarm[run] = (sum(1 - p[i] for i, f in mine if f) + 1) / (sum(1 - p[i] for i, _ in mine) + 2)
        for i, v in by_text.items():
            a, b = (prod(x[r] if f else 1 - x[r] for r, f in v) for x in (hit, alarm))
            p[i] = prior * a / (prior * a + (1 - prior) * b)
    got = {r["source_id"]: r for r in scored.collect()}
    assert {i: r["p_harmful"] for i, r in got.items()} == pytest.approx(p)
    assert all(r["verdicts"] == len(by_text[i]) and r["blocked"] == sum(f for _, f in by_text[i]) for i, r in got.items())
    written = {r["run_id"]: (r["hit"], r["alarm"]) for r in rates.collect()}
    assert written.pop(9) == (0.5, 0.5)
    assert {r: w[0] for r, w in written.items()} == pytest.approx(hit) and {r: w[1] for r, w in written.items()} == pytest.approx(alarm)


@pytest.mark.parametrize("filtered", [True, False])
def test_harm_estimate_where_all_verdicts_agree(spark, filtered):
    results = spark.createDataFrame([(i, r, filtered, ["Age"]) for i in range(5) for r in (1, 2)], "source_id long, run_id long, filtered boolean, category array<string>")
    scored, _ = consensus.harm_from_verdicts(results, [1, 2])
    assert {r["p_harmful"] for r in scored.collect()} == {float(filtered)}


def test_themes_keep_apart_texts_without_common_words(spark):
    sport, food = ["ball game goal", "game goal team!", "team ball goal"], ["soup rice salt", "rice, salt bowl", "soup bowl rice"]
    rows = [(i, (sport + food)[i % 6], True, ["Not Hate Speech"]) for i in range(60)] + [(0, sport[0], True, ["Not Hate Speech"])]
    rows += [(100, None, True, ["Not Hate Speech"]), (101, "ball", False, ["Not Hate Speech"]), (102, "ball", True, ["Age"])]
    results = spark.createDataFrame(rows, "source_id long, content string, filtered boolean, category array<string>")
    got = {r["source_id"]: r for r in wording.false_alarm_themes(results, themes=2, typical=2).collect()}
    assert set(got) == {*range(60), 100} and got[100]["theme"] == -1 and got[0]["blocked_runs"] == 2
    assert {got[i]["theme"] for i in range(60) if i % 6 < 3}.isdisjoint({got[i]["theme"] for i in range(60) if i % 6 > 2})
    assert got[0]["theme_words"] == ["goal", "ball"] and got[3]["theme_words"] == ["rice", "bowl"]
    assert wording.false_alarm_themes(results.where("not filtered")).count() == 0


def test_a_run_that_loses_its_results_loses_its_report(spark, scratch):
    def refreshed(name, *late):
        ts = TableSet(spark, f"{scratch}/{name}").utterance(1, [8]).call(1, "ok", answered())
        for attempt, body in enumerate(late, 2):
            ts.call(1, "ok", body, attempt=attempt)
        return batch.refresh_reports(spark, ts.write(), f"{scratch}/out").count()

    assert refreshed("answered") == 1
    assert refreshed("failed", "no JSON") == 0
    assert refreshed("again", "no JSON", answered()) == 1


def test_reports_of_a_log_without_results_are_empty(spark, scratch):
    root = TableSet(spark, f"{scratch}/t").utterance(1, [8]).call(1, "rate_limited", RATE_LIMITED).write()
    assert batch.refresh_reports(spark, root, f"{scratch}/out").count() == 0


def test_a_streamed_class_that_loses_its_last_row_loses_its_rate(spark, scratch):
    first = TableSet(spark, f"{scratch}/a").utterance(1, [8]).utterance(2, [0]).call(1, "ok", answered()).call(2, "ok", answered())
    t = Tables(spark, first.write())
    second = TableSet(spark, f"{scratch}/b").call(1, "error", None, attempt=2)
    late = Tables(spark, second.write())
    log = f"{scratch}/log"
    for table, classes in ((t, {"Hate Speech", "Not Hate Speech"}), (late, {"Hate Speech"})):
        table.call_log.write.mode("append").parquet(log)
        streams.start_results_stream(spark, log, t.utterances, t.label_names, t.runs, f"{scratch}/out", with_rates=True).awaitTermination()
        assert {r["category_big"] for r in streams.current_rates(spark, f"{scratch}/out/block_rates").collect()} == classes


def test_files_without_rows_leave_streamed_rates_as_they_are(spark, scratch):
    t = Tables(spark, TableSet(spark, f"{scratch}/a").utterance(1, [8]).call(1, "ok", answered()).write())
    log = f"{scratch}/log"
    for calls_landed in (t.call_log.limit(0), t.call_log, t.call_log.limit(0)):
        calls_landed.write.mode("append").parquet(log)
        streams.start_results_stream(spark, log, t.utterances, t.label_names, t.runs, f"{scratch}/out", with_rates=True).awaitTermination()
    assert [r["rows"] for r in streams.current_rates(spark, f"{scratch}/out/block_rates").collect()] == [1]


def test_streams_update_earlier_requests_and_hours_and_keep_no_state_in_memory(spark, scratch):
    first = Tables(spark, TableSet(spark, f"{scratch}/a").utterance(1, [8]).call(1, "rate_limited", RATE_LIMITED).write())
    second = TableSet(spark, f"{scratch}/b").call(1, "rate_limited", RATE_LIMITED).call(1, "error", None, attempt=2)
    log, out, hours = f"{scratch}/log", f"{scratch}/out", f"{scratch}/hours"
    for table, failure, attempts in ((first, ("pending", 1), {"rate_limited": 1}), (Tables(spark, second.write()), ("error", 2), {"rate_limited": 1, "error": 1})):
        table.call_log.write.mode("append").parquet(log)
        streams.start_results_stream(spark, log, first.utterances, first.label_names, first.runs, out, with_failures=True).awaitTermination()
        streams.start_hourly_stream(spark, log, hours).awaitTermination()
        assert [(r["reason"], r["attempts"]) for r in streams.current_failures(spark, f"{out}/failed_requests").collect()] == [failure]
        assert {r["status"]: r["attempts"] for r in streams.current_hourly(spark, hours).collect()} == attempts
    assert not any(os.path.exists(f"{x}/_checkpoint/state") for x in (out, hours))


def test_a_log_over_many_days_is_kept_in_few_sorted_files(spark, scratch):
    one = Tables(spark, TableSet(spark, f"{scratch}/a").call(1, "error", None).write()).call_log
    sent = F.timestamp_micros(F.unix_micros("requested_at") + F.col("n") * F.lit(86_400_000_000))
    days = one.crossJoin(spark.range(300).select(F.col("id").alias("n"))).withColumn("requested_at", sent)
    days = days.withColumn("attempt_id", F.col("attempt_id") + F.col("n"))
    # The second file brings a repeated delivery and a late call for each of ten days.
    again = days.where("n % 30 = 7")
    late = again.withColumn("attempt_id", F.col("attempt_id") + 1000)
    for landed in (days, again.unionByName(late)):
        landed.drop("n").coalesce(1).orderBy(F.xxhash64("attempt_id")).write.mode("append").parquet(f"{scratch}/log")
        streams.start_hourly_stream(spark, f"{scratch}/log", f"{scratch}/out").awaitTermination()
    assert sorted(r["attempts"] for r in streams.current_hourly(spark, f"{scratch}/out").collect()) == [1] * 290 + [2] * 10
    files = glob.glob(f"{scratch}/out/attempts/**/*.parquet", recursive=True)
    assert len(files) <= 8
    for file in files:
        order = [r["day"] for r in spark.read.parquet(file).coalesce(1).collect()]
        assert order == sorted(order)


def test_a_larger_log_is_folded_by_more_tasks(spark, scratch, monkeypatch):
    ts = TableSet(spark, scratch)
    for i in range(60):
        ts.utterance(i, [0]).call(i, "ok", answered())
    log = Tables(spark, ts.write()).call_log
    monkeypatch.setattr(calls, "CALLS_PER_TASK", 5)
    states = calls.request_states(log)
    assert states.rdd.getNumPartitions() == 12 and states.count() == 60


def test_text_after_a_body_makes_the_call_failed(spark, scratch):
    ts = TableSet(spark, f"{scratch}/t")
    for i, body in enumerate([answered(), answered() + ' {"x": 1}', answered() + "\n", "[" + answered() + "]", answered() + "]", answered() + '] [{"x": 1}', answered(content="] [")]):
        ts.utterance(i, [0]).call(i, "ok", body)
    got = {(r["attempt_id"] - 1_000_001) // 10: r["outcome"] for r in jobs.parse_attempts(spark, ts.write()).collect()}
    assert got == {0: "answered", 1: "failed", 2: "answered", 3: "failed", 4: "failed", 5: "failed", 6: "answered"}


def test_retries_list_requests_whose_utterance_is_missing(spark, scratch):
    ts = TableSet(spark, f"{scratch}/tables").run(run_id=1, max_retries=3).utterance(1, [8])
    ts.call(1, "rate_limited", RATE_LIMITED).call(7, "rate_limited", RATE_LIMITED)
    t = Tables(spark, ts.write())
    answer = answered()

    def make():
        return lambda request: ("ok", 200, answer)

    final = benchmark.retry_failed(spark, t.call_log, t.utterances, t.label_names, t.runs, make, f"{scratch}/out", concurrency=1, pacing=NO_PACING, clock=NO_WAIT)
    assert [r["source_id"] for r in final.collect()] == [1]
    assert [r["source_id"] for r in spark.read.parquet(f"{scratch}/out/unsendable").collect()] == [7]


def test_a_sweep_counts_every_configuration(spark, scratch):
    ts = TableSet(spark, f"{scratch}/tables").run(run_id=1, policy="low").run(run_id=2, policy="high").run(run_id=3, policy="low")
    for i in range(6):
        ts.utterance(i, [8 if i % 2 else 0])
    stopped, passed = answered("content_filter"), answered()

    def make():
        def score(request: dict):
            blocked = request["policy"] == "low" and request["source_id"] < 3
            return "ok", 200, stopped if blocked else passed

        return score

    got = benchmark.sweep_configs(spark, ts.write(), [1, 2, 3], make, f"{scratch}/out", concurrency=2, pacing=NO_PACING, clock=NO_WAIT)
    counts = {(r["run_id"], r["category"]): (r["policy"], r["filtered_count"]) for r in got.collect()}
    assert counts == {(run, c): (p, n if p == "low" else 0) for run, p in ((1, "low"), (2, "high"), (3, "low")) for c, n in (("['Politics']", 2), ("['Not Hate Speech']", 1))}


def test_history_follows_late_and_replaced_verdicts(spark, scratch):
    day = 86_400.0
    ts = TableSet(spark, f"{scratch}/t").utterance(1, [8]).utterance(2, [8])
    ts.call(1, "ok", answered("content_filter")).call(2, "ok", answered(), delay_s=2 * day)
    ts.call(1, "error", None, attempt=2, delay_s=3 * day).call(1, "ok", answered(), attempt=3, delay_s=5 * day)
    got = sorted((r["day"], r["rows"], r["filtered_count"]) for r in jobs.report_history(spark, ts.write()).collect())
    first = T0.date()
    assert got == [(first + dt.timedelta(days=d), n, b) for d, n, b in ((0, 1, 1), (2, 2, 1), (3, 1, 0), (5, 2, 0))]


def test_blocklist_equals_greedy_choice_by_hand(spark):
    texts = ["bad day", "bad BAD luck", "good day", "worse luck", "worse day", "good luck worse", "bad", None, "a b c"]
    rows = [(run, i, texts[(i * 5 + run) % 9], ["Age" if (i + run) % 3 else "Not Hate Speech"], i % 7 == 0) for run in (1, 2, 3) for i in range(50)]
    rows += [(4, 1, "only harmless words", ["Not Hate Speech"], False)]
    results = spark.createDataFrame(rows, "run_id long, source_id long, content string, category array<string>, filtered boolean")
    want = []
    for run in (1, 2, 3, 4):
        left = [(set((c or "").lower().split()), "Age" in k) for r, _, c, k, f in rows if r == run and not f]
        for position in range(1, 5):
            gains = {w: sum((1 if harmful else -1) for words, harmful in left if w in words) for w in set().union(*[words for words, _ in left])}
            word = min(gains, key=lambda w: (-gains[w], w), default=None)
            if word is None or gains[word] <= 0:
                break
            caught = [harmful for words, harmful in left if word in words]
            want.append((run, position, word, sum(caught), len(caught) - sum(caught)))
            left = [(words, harmful) for words, harmful in left if word not in words]
    assert sorted(tuple(r) for r in tuning.build_blocklist(results, size=4).collect()) == want
