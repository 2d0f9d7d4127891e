"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random

from filterlens.llm.near_duplicates import bands_for, similar_texts


def grams(text):
    w = (text or "").split()
    return frozenset([tuple(w)] if 0 < len(w) < 5 else [tuple(w[i : i + 5]) for i in range(len(w) - 4)])


def test_classes_and_links_equal_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    base = [[rng.choice(words) for _ in range(rng.choice([3, 8, 40, 60]))] for _ in range(25)]
    rows = []
    for i in range(200):
        w = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
            w[rng.randrange(len(w))] = rng.choice(words)
        rows.append((i, " ".join(w), 1))
    rows += [(500, None, 1), (501, "", 1), (502, "  ", 1), (None, rows[0][1], 1)]
    got = similar_texts(spark.createDataFrame(rows, "doc_id long, text string, links int"), block=16).collect()

    texts = sorted({t for _, t, _ in rows if grams(t)})
    sets = {t: grams(t) for t in texts}
    near = {t: [u for u in texts if len(sets[t] & sets[u]) >= 0.8 * len(sets[t] | sets[u]) - 1e-9] for t in texts}
    root = {t: t for t in texts}
    for _ in texts:
        root = {t: min(root[u] for u in near[t]) for t in texts}
    ids = {}
    for i, t, _ in rows:
        if grams(t) and i is not None:
            ids[root[t]] = min(i, ids.get(root[t], i))
    assert len(got) == len(rows)
    for row in got:
        if grams(row["text"]):
            assert (row["class_id"], row["links_"]) == (ids[root[row["text"]]], len(near[row["text"]]) - 1)
        else:
            assert row["kept"] and row["links_"] == 0
    kept = [r["text"] for r in got if r["kept"] and grams(r["text"])]
    assert len(kept) == len(ids) == len({root[t] for t in kept})


def test_of_repeated_rows_one_is_kept(spark):
    rows = [(1, "one two three four five six", "a")] * 3 + [(2, "one two three four five six", "b"), (3, None, "c"), (3, None, "c"), (None, "x y", "d"), (None, "x y", "d")]
    got = [(r["doc_id"], r["kept"]) for r in similar_texts(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()]
    assert sorted(got, key=str) == [(1, False), (1, False), (1, True), (2, False), (3, True), (3, True), (None, False), (None, True)]


def test_empty_table_and_band_count(spark):
    assert similar_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert 1 - (1 - 0.8**5) ** bands_for(0.8, 0.999) >= 0.999
