"""Exact copies, fixed phrases and whitening against direct calculations on made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from filterlens.llm.collocations import mine_phrases
from filterlens.llm.exact_copies import mark_copies
from filterlens.llm.whitening import whiten


def squeezed(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


@pytest.mark.parametrize("content_hash", [F.md5, lambda c: F.length(c).cast("string")], ids=["md5", "colliding"])
def test_copies_equal_brute_force(spark, content_hash):
    texts = ["a b", "ab", "a\tb ", "ba", None, "", " \n", "ab c", "é x", "éx", "long " * 50_000, "long" * 50_000, " "]
    rows = [(i, texts[i % len(texts)], "x") for i in range(80)] + [(3, texts[3], "x"), (None, "ab", "y"), (None, "solo", "y")]
    got = mark_copies(spark.createDataFrame(rows, "doc_id long, text string, kept string"), content_hash=content_hash).collect()
    groups = defaultdict(list)
    for i, t, _ in rows:
        groups[squeezed(t)].append((-len(t or ""), i is None, i or 0))
    assert len(got) == len(rows)
    for row in got:
        group = groups[squeezed(row["text"])]
        first = min(group)
        assert (row["keep_id"], row["group_size"]) == (None if first[1] else first[2], len(group))
    kept = Counter(squeezed(r["text"]) for r in got if r["kept_"])
    assert kept == Counter(dict.fromkeys(groups, 1))


def test_no_copies_in_an_empty_table(spark):
    assert mark_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def phrases_by_hand(rows, longest, least, best):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                for i in range(len(words) - k + 1):
                    counts[lang or "und"][tuple(words[i : i + k])] += 1
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = defaultdict(int)
        for p, a in candidates.items():
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                held[part] = max(held[part], a)
        scored = []
        for p, a in candidates.items():
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if 100 * held[p] < 80 * a:
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:best])]
    return sorted(out)


@pytest.mark.parametrize("best", [5, 40, 2000])
def test_phrases_equal_brute_force(spark, best):
    rng = random.Random(5)
    words = ["the", "of", "É", "new", "York", "city", "state", " x", "a.b", "in"] + [f"w{i}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(len(words))]
    fixed = ["new york city state", "of the w1", "w2 w3", "w7 w8 w9 w10"]
    rows = []
    for i in range(400):
        parts = rng.choices(words, weights, k=rng.randrange(30)) + rng.choices(fixed, k=3)
        rng.shuffle(parts)
        rows.append((["en", "de", None][i % 3], "".join(w + rng.choice([" ", "  ", "\t", " ", ", ", "\n"]) for w in parts), i))
    rows += [("en", None, 0), ("fr", "", 0), ("fr", None, 0), ("es", "lone words only", 0)]
    docs = spark.createDataFrame(rows, "lang string, text string, a int")
    got = sorted(tuple(r) for r in mine_phrases(docs, least=4, best=best).collect())
    assert got == phrases_by_hand([r[:2] for r in rows], 4, 4, best)


def test_phrase_goes_if_it_mostly_occurs_in_a_longer_one_of_common_words(spark):
    fixed = ["alpha the beta of", "of gamma the delta"] + [f"left{i} right{i}" for i in range(30)]
    rows = [("en", ". ".join([*fixed, *["the. of"] * 50])) for _ in range(10)]
    got = sorted(tuple(r) for r in mine_phrases(spark.createDataFrame(rows, "lang string, text string"), least=4, best=12).collect())
    assert got == phrases_by_hand(rows, 4, 4, 12)


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_whitening_equals_direct_calculation(spark, weigh_copies):
    rng = np.random.default_rng(2)
    mixed = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 3
    rows = [(i, [float(np.float32(c)) for c in v]) for i, v in enumerate(mixed)]
    rows += [(1000 + i, rows[i % 7][1]) for i in range(200)] + [(5, rows[5][1]), (None, rows[6][1])]
    odd = [(900, None), (901, []), (902, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (903, [float("nan")] * 6), (904, [float("-inf")] * 6), (905, [1.0, 2.0])]
    got = whiten(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), weigh_copies=weigh_copies).collect()

    whole = [tuple(int(np.floor(256 * c)) for c in v) for _, v in rows]
    fit = np.array(whole if weigh_copies else sorted(set(whole)))
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 4 * len(rows) and {r["n"] for r in got} == {n} and got[0]["identity_error"] < 1e-9
    by_id = dict(zip([i for i, _ in rows], whole, strict=True))
    signs = {}
    for row in got:
        k, x = row["component"], by_id[row["vec_id"]]
        assert int(row["deviation"]) == sum((n * int(c) - int(s)) ** 2 for c, s in zip(x, sums, strict=True))
        want = (np.array(x) - sums / n) @ axes[:, -k] / np.sqrt(values[-k])
        sign = signs.setdefault(k, np.sign(want * row["whitened"]) or 1)
        assert row["whitened"] == pytest.approx(sign * want, abs=1e-9)
        assert row["explained"] == pytest.approx(values[-k] / values.sum())


def test_whitening_without_variance_and_of_huge_entries(spark):
    schema = "vec_id long, embedding array<double>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    huge = whiten(spark.createDataFrame([(1, [1e12, 0.0]), (2, [-1e12, 0.0])], schema)).collect()
    assert {int(r["deviation"]) for r in huge} == {(2 * 256 * 10**12) ** 2}
