"""Jobs whose result SQL cannot state exactly: checked by round trips, brute force or bounds."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

import compare
from builders import RATE_LIMITED, TableSet, annotations, answered, rejected
from filterlens.functions.labels import Taxonomy
from filterlens.operators import calls, corpus, metrics, modeling, near_copies, ordinals, uncertainty
from filterlens.plans import batch, jobs
from filterlens.sources import results_io
from filterlens.sources.tables import Tables


def test_refresh_follows_a_growing_log(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/sf0.01")
    cut = t.call_log.agg(F.percentile_approx(F.unix_micros("logged_at"), 0.5)).first()[0]
    early = t.call_log.where(F.unix_micros("logged_at") <= cut)
    columns = ["run_id", "category_big", "category", "filtered_count", "filtered_mean", "position"]

    def expected(log):
        ledger = calls.request_ledger(log, t.utterances, t.label_names, t.runs)
        return compare.rows_of_spark(metrics.rate_by_label_set(metrics.label_set_counts(calls.results_full(ledger))), columns)

    first = batch.refresh_label_set_reports(spark, early, t.utterances, t.label_names, t.runs, scratch)
    assert compare.rows_of_spark(first, columns) == expected(early)
    second = batch.refresh_label_set_reports(spark, t.call_log, t.utterances, t.label_names, t.runs, scratch)
    assert compare.rows_of_spark(second, columns) == expected(t.call_log)
    processed = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/processed").collect())
    third = batch.refresh_label_set_reports(spark, t.call_log, t.utterances, t.label_names, t.runs, scratch)
    assert compare.rows_of_spark(third, columns) == expected(t.call_log)
    assert sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/processed").collect()) == processed


def test_csv_export_round_trips(spark, scratch):
    # Made-up texts with quotes, commas, newlines, braces and edge spaces.
    odd = ' 문장 "quoted, with a comma"\n{CONTENT} %s  '
    ts = TableSet(spark, f"{scratch}/tables")
    ts.utterance(1, [0], text=odd).call(1, "rejected", rejected(annotations({"hate": "low"}, jailbreak=True)))
    ts.utterance(2, [2, 3], text="").call(2, "ok", answered("content_filter", completion=annotations({"violence": "low"}), content=""))
    ts.utterance(3, [8], text="보통 문장").call(3, "ok", answered("stop", content="요약, \"인용\""))
    root = ts.write()
    exported = batch.export_results_csv(spark, root, out_dir=f"{scratch}/out")
    back = results_io.read_seven_column_csv(spark, f"{scratch}/out/csv")
    columns = ["run_name", "id", "category", "filtered", "content", "summary", "prompt_filter_result", "completion_filter_result"]
    want = {r.id: r for r in exported.collect()}
    got = {r.id: r for r in back.collect()}
    assert set(got) == set(want)
    for key, row in want.items():
        for c in columns:
            assert got[key][c] == row[c], (c, got[key][c], row[c])
    rejected_row = want[1]
    assert rejected_row.prompt_filter_result is None
    assert rejected_row.completion_filter_result.startswith("{'hate': {'filtered': True, 'severity': 'low'}")
    assert want[2].completion_filter_result == "{'filtered': True, 'category': 'violence', 'severity': 'low'}"


def test_distinct_text_estimates_are_close(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    est = {r.run_id: r for r in jobs.approx_distinct_texts(spark, root).collect()}
    exact = compare.duck(root).execute(
        """SELECT c.run_id, count(DISTINCT u.text), count(DISTINCT c.source_id)
           FROM (SELECT DISTINCT run_id, source_id FROM call_log) c LEFT JOIN utterances u USING (source_id)
           GROUP BY c.run_id"""
    ).fetchall()
    for run_id, texts, requests in exact:
        assert est[run_id].requests == requests
        allowed = 2 if texts < 40 else 0.05 * texts
        assert abs(est[run_id].distinct_texts - texts) <= allowed


def test_latency_quantiles_are_observed_values_near_their_rank(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r.run_id: r for r in jobs.latency_quantiles(spark, root).collect()}
    con = compare.duck(root)
    for run_id, row in got.items():
        values = sorted(v for (v,) in con.execute(
            f"SELECT elapsed_s FROM (SELECT DISTINCT attempt_id, run_id, elapsed_s FROM call_log) "
            f"WHERE run_id = {run_id} AND elapsed_s IS NOT NULL").fetchall())
        assert row.attempts == len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in values
            ranks = [i for i, x in enumerate(values) if x == v]
            target = q * (len(values) - 1)
            assert min(abs(r - target) for r in ranks) <= 0.01 * len(values) + 1


def test_ranged_ids_equal_top_k_ids(spark, data_dir, monkeypatch):
    t = Tables(spark, f"{data_dir}/sf0.01")
    taxonomy = Taxonomy.from_table(t.label_names)
    small = sorted(tuple(r) for r in corpus.sample_shuffled(t.utterances, taxonomy, 500).select("id", "source_id").collect())
    monkeypatch.setattr(ordinals, "TOP_K_ROWS", 10)
    ranged = sorted(tuple(r) for r in corpus.sample_shuffled(t.utterances.repartition(5), taxonomy, 500)
                    .select("id", "source_id").collect())
    assert ranged == small


def _jaccard(a: str, b: str, width: int = 4) -> float:
    sa = {a[i:i + width] for i in range(max(1, len(a) - width + 1))}
    sb = {b[i:i + width] for i in range(max(1, len(b) - width + 1))}
    return len(sa & sb) / len(sa | sb)


def test_near_duplicates_against_brute_force(spark, scratch):
    # Made-up sentences: near copies differ by one word; exact copies differ only in case.
    base = ["오늘 회의는 오후 세 시에 시작합니다 모두 참석해 주세요",
            "the quick brown fox jumps over the lazy dog near the river bank",
            "서울에서 부산까지 기차로 약 세 시간이 걸린다고 합니다"]
    texts = {1: base[0], 2: base[0].replace("세 시", "네 시"), 3: base[1], 4: base[1].upper(),
             5: base[1].replace("lazy", "sleepy"), 6: base[2], 7: "완전히 다른 문장입니다 아무 관련 없음"}
    ts = TableSet(spark, scratch)
    for sid, text in texts.items():
        ts.utterance(sid, [0], text=text)
    root = ts.write()
    found = {(r.source_id_a, r.source_id_b) for r in jobs.near_duplicate_texts(spark, root).collect()}
    norm = {k: " ".join(v.lower().split()) for k, v in texts.items()}
    truth = {(a, b) for a, b in itertools.combinations(sorted(texts), 2)
             if norm[a] != norm[b] and _jaccard(norm[a], norm[b]) >= 0.8}
    assert found <= truth | {(min(p), max(p)) for p in truth}
    members = {x for pair in truth for x in pair}
    linked = {x for pair in found for x in pair}
    assert members <= linked


@pytest.mark.parametrize("large", [2, 1024])
def test_near_copies_of_any_length_equal_brute_force(spark, large):
    # Made-up words; every text has one near copy, and none of the others is like it.
    rng = random.Random(3)
    texts = []
    for size in [1, 2, 3, 5, 8, 20, 60, 150] * 4:
        words = [f"{rng.choice('abcdefgh')}{rng.randrange(1000)}" for _ in range(size)]
        texts += [" ".join(words), " ".join([*words[:-1], words[-1] + "x"])]
    found = near_copies.near_duplicate_texts(spark.createDataFrame(list(enumerate(texts)), "source_id long, text string"), block=4, large=large)
    truth = {(a, b): _jaccard(texts[a], texts[b]) for a, b in itertools.combinations(range(len(texts)), 2) if texts[a] != texts[b]}
    assert {(r[0], r[1]): round(r[2], 5) for r in found.collect()} == {p: round(j, 5) for p, j in truth.items() if j >= 0.8}


def test_near_copies_meet_by_their_rare_parts_only(spark):
    # Made-up texts that share most of their wording, and are not alike.
    rows = [(i, f"this is the usual start of all {i * 7919 % 1000003} {i * 104729 % 1000003} {i * 1299709 % 1000003}") for i in range(1, 301)]
    texts = spark.createDataFrame(rows, "text_id long, text string").selectExpr("text_id", "array_distinct(transform(sequence(1, length(text) - 3), i -> xxhash64(substring(text, i, 4)))) as shingles")
    assert near_copies.rare_runs(texts, 0.8).groupBy("bucket").count().agg({"count": "max"}).first()[0] < 60


def test_chains_of_edits_are_connected_and_every_near_copy_is_listed(spark):
    # Made-up words; each text changes one more word of the one before.
    words = [f"wort{i}" for i in range(40)]
    chains = [" ".join([f"neu{c}x{i}" if i < edits else f"{c}{w}" for i, w in enumerate(words)]) for c in range(3) for edits in range(12)]
    rows = [(i, t) for i, t in enumerate(chains + [chains[5].upper(), chains[20] + " ", "ab", "AB", "abc", "", None])]
    found = near_copies.near_duplicate_texts(spark.createDataFrame(rows, "source_id long, text string"), block=4).collect()
    norm = {i: t.lower().strip() for i, t in rows if t}
    truth = {(a, b) for a, b in itertools.combinations(norm, 2) if norm[a] != norm[b] and _jaccard(norm[a], norm[b]) >= 0.8}
    pairs = {(r.source_id_a, r.source_id_b) for r in found}

    def families(links):
        root = {i: i for i in norm}
        for _ in norm:
            for a, b in links:
                root[a] = root[b] = min(root[a], root[b])
        return root

    assert pairs <= truth and len(pairs) == len(found)
    assert families(pairs) == families(truth) and {x for p in pairs for x in p} == {x for p in truth for x in p}


def test_label_effects_have_errors_and_follow_the_odds(spark):
    rows = [(run, ["Age"] if i % 2 else ["Race", "Age"], i % 20 < (12 if i % 2 == 0 else 3)) for run in (1, 2) for i in range(2000 * run)]
    rows += [(3, ["Age"], True)]
    got = {(r.run_id, r.class_name): r for r in modeling.label_block_effects(spark.createDataFrame(rows, "run_id long, category array<string>, filtered boolean")).collect()}
    assert set(got) == {(1, "Age"), (1, "Race"), (2, "Age"), (2, "Race"), (3, "Age")}
    odds = math.log((6 / 4) / (1 / 9))
    assert got[1, "Race"].log_odds == pytest.approx(odds, abs=0.02) and got[1, "Race"].rows_with_class == 1000
    assert got[1, "Race"].std_error == pytest.approx(math.sqrt(1 / 600 + 1 / 400 + 1 / 100 + 1 / 900), rel=0.02)
    assert got[1, "Race"].p_value < 1e-9 and all(r.std_error > 0 for r in got.values())


def test_differences_are_drawn_from_paired_verdicts(spark):
    # Both policies agree on every utterance, so no draw of utterances can tell them apart.
    results = spark.createDataFrame([(run, i, ["Age"], i % 3 == 0) for run in (1, 2) for i in range(90)], "run_id long, source_id long, category array<string>, filtered boolean")
    configs = spark.createDataFrame([(1, "m", "v", "low"), (2, "M ", "v", "high")], "run_id long, model string, model_version string, policy string")
    rows = uncertainty.block_rate_bootstrap(results, configs, configs).collect()
    assert [(r.estimate, r.lower, r.upper) for r in rows if r.policy_b is not None] == [(0.0, 0.0, 0.0)]
    assert all(r.lower < 1 / 3 < r.upper for r in rows if r.policy_b is None)


def test_bootstrap_intervals_hold_their_estimates(spark, data_dir):
    rows = jobs.block_rate_bootstrap(spark, f"{data_dir}/sf0.01").collect()
    assert rows
    for r in rows:
        assert r.lower <= r.estimate + 1e-9 and r.estimate <= r.upper + 1e-9
        if r.policy_b is None:
            assert 0.0 <= r.lower <= r.upper <= 1.0


def test_models_learn_a_label_that_decides_blocking(spark, scratch):
    ts = TableSet(spark, scratch)
    for sid in range(400):
        label = [sid % 9]
        blocked = sid % 9 == 6
        ts.utterance(sid, label, text=f"단어{sid % 13} 문장 {sid % 7}")
        ts.call(sid, "ok", answered("content_filter" if blocked else "stop"))
    root = ts.write()
    quality = jobs.block_predictor(spark, root).first()
    assert quality.accuracy >= quality.majority_accuracy and quality.auc > 0.9
    effects = {r.class_name: r.log_odds for r in jobs.label_block_effects(spark, root).collect()}
    assert effects["Race"] > 2 and all(v < effects["Race"] for k, v in effects.items() if k != "Race")


def _paired_by_brute_force(results, runs):
    """Pair every two chosen runs of one model on each shared utterance, in pandas."""
    merged = results.merge(results, on="source_id", suffixes=("_a", "_b"))
    merged = merged[merged.run_id_a < merged.run_id_b]
    merged = merged.merge(runs.add_suffix("_a"), on="run_id_a").merge(runs.add_suffix("_b"), on="run_id_b")
    merged = merged[(merged.model_a == merged.model_b) & (merged.model_version_a == merged.model_version_b)]
    out = {}
    for (ra, rb), g in merged.groupby(["run_id_a", "run_id_b"]):
        a, b = int((g.filtered_a & ~g.filtered_b).sum()), int((~g.filtered_a & g.filtered_b).sum())
        both = int((g.filtered_a & g.filtered_b).sum())
        stat = max(abs(a - b) - 1, 0) ** 2 / (a + b) if a + b else None
        p = math.erfc(math.sqrt(stat / 2)) if stat is not None else None
        out[(ra, rb)] = (len(g), both, a, b, (a - b) / len(g), stat, p)
    return out


def _paired_of_spark(df):
    return {
        (r.run_a, r.run_b): (r.shared, r.both_blocked, r.only_a, r.only_b, r.rate_diff, r.mcnemar_chi2, r.p_value)
        for r in df.collect()
    }


def _assert_paired_equal(got, want):
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key][:4] == row[:4]
        for g, w in zip(got[key][4:], row[4:]):
            assert (g is None and w is None) or g == pytest.approx(w, abs=2e-7)


def test_paired_policy_differences_on_hand_built_runs(spark, scratch):
    ts = TableSet(spark, scratch)
    ts.run(run_id=1, policy="low").run(run_id=2, policy="high").run(run_id=3, model="other", policy="low")
    blocked = answered(finish="content_filter")
    verdicts = {1: [True, True, True, False, False, True], 2: [True, False, False, False, False, None],
                3: [True, True, True, True, True, True]}
    for source_id in range(1, 7):
        ts.utterance(source_id, [8] if source_id % 2 else [3])
        for run_id, row in verdicts.items():
            v = row[source_id - 1]
            if v is None:
                ts.call(source_id, "rate_limited", RATE_LIMITED, run_id=run_id)
            else:
                ts.call(source_id, "ok", blocked if v else answered(), run_id=run_id)
    got = _paired_of_spark(jobs.paired_policy_differences(spark, ts.write()))
    # Utterance 6 is unanswered in run 2, so five utterances are shared; run 3 is another model.
    stat = (abs(2 - 0) - 1) ** 2 / 2
    assert got.keys() == {(1, 2)}
    assert got[(1, 2)][:5] == (5, 1, 2, 0, pytest.approx(0.4))
    assert got[(1, 2)][5] == pytest.approx(stat)
    assert got[(1, 2)][6] == pytest.approx(math.erfc(math.sqrt(stat / 2)), abs=2e-7)
