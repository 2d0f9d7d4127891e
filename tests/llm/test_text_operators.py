"""Quality statistics, contamination, toxicity and piece ids on small and odd rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from math import comb
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from filterlens.llm import contamination, pieces, quality_rules, toxicity

TEXTS = ["one two three four five six one two three four five x", "a\na\n\nb # $ %", "", None, "   ", "word " * 40, "Ünï cödé &<>| x"]


def statistics(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    hit = {i + k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if x.strip()]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines), len(lines) - len(set(lines)), len(hit)


def test_text_statistics(spark):
    df = quality_rules.measure(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string"))
    for row in df.collect():
        assert tuple(row[n] for n in quality_rules.STATISTICS) == statistics(TEXTS[row["doc_id"]])


def test_binomial_tail_is_exact(spark):
    cases = [(0, 50), (1, 50), (3, 200), (10, 1000)]
    df = spark.createDataFrame(cases, "k long, n long").withColumn("p", quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.02))
    for row in df.collect():
        exact = sum(comb(row["n"], i) * 0.02**i * 0.98 ** (row["n"] - i) for i in range(row["k"] + 1))
        assert row["p"] == pytest.approx(exact, rel=1e-9)


def test_cutoffs_reject_bad_rows_and_keep_good_ones(spark):
    # Made-up counts: good texts have no symbols, bad ones two per word.
    rows = [("en", i % 10 > 0, 100, 500, 0 if i % 10 else 200, 5, 0, 0) for i in range(2000)]
    labelled = spark.createDataFrame(rows, "stratum string, good boolean, n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long")
    assert [(r["stratum"], r["rule"]) for r in quality_rules.safe_cutoffs(labelled).collect()] == [("en", "symbols per word")]
    assert quality_rules.safe_cutoffs(labelled.limit(100)).count() == 0


def test_contamination_equals_a_scan_of_all_windows(spark):
    rng = random.Random(5)
    words = [f"t{i}" for i in range(60)]
    items = [(i, " ".join(rng.choice(words) for _ in range(rng.choice([3, 13, 30])))) for i in range(12)] + [(98, None), (None, "t1 t2"), (99, "...")]
    rows = [(i, " ".join([rng.choice(words) for _ in range(30)] + (rng.choice(items[:12])[1].upper().split() if i % 2 else []))) for i in range(60)] + [(900, None), (901, "")]
    windows = {}
    for i, text in items:
        w = re.findall("[0-9a-z]+", text or "")
        for k in range(max(len(w) - 13, 0) + 1) if w and i is not None else ():
            windows.setdefault(tuple(w[k : k + 13]), set()).add(str(i))
    got = contamination.mark_contaminated(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), slop=1)
    for row in got.collect():
        w, hit, found = re.findall("[0-9a-z]+", (row["text"] or "").lower()), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= ids
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(w), len(hit), sorted(found))
        assert row["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(w))


def test_toxicity_on_held_out_rows(spark):
    # Made-up texts: the word "vile" stands for an insult.
    rng = random.Random(1)
    rows = [(i, " ".join([rng.choice("abcdefghij") * 3 for _ in range(30)] + ["vile"] * (i % 4 == 0))) for i in range(600)]
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows] + [(None, 1), (5, None)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, labels)
    held = scored.filter((toxicity.fold(F.col("doc_id")) == toxicity.HELD_OUT) & (F.col("doc_id") < 1000)).collect()
    assert held and all((r["score"] >= toxicity.CUTOFF) == (r["doc_id"] % 4 == 0) for r in held)
    assert scored.filter("score is null or score < 0 or score > 1").count() == 0
    assert toxicity.score_toxicity(docs, labels.limit(0)).filter("score != 0").count() == 0


def test_toxicity_learns_words_from_every_fold_but_the_held_out_one(spark):
    # Made-up texts: "vile" and "nasty" stand for insults; "vile" is labelled in fold 2 only.
    # Every text has words of its own, so an unknown word says nothing.
    rng = random.Random(2)
    folds = {i: zlib.crc32(str(i).encode()) % toxicity.FOLDS for i in range(900)}
    insult = {i: "nasty" if folds[i] == 0 or (folds[i] == 2 and i % 8 == 0) else "vile" for i in folds}
    rows = [(i, " ".join([rng.choice("abcdefghij") * 3 for _ in range(30)] + [f"own{i}", f"more{i}"] + [insult[i]] * (i % 4 == 0))) for i in folds]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in folds], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()
    held = [r for r in scored if folds[r["doc_id"]] == toxicity.HELD_OUT]
    assert held and all((r["score"] >= toxicity.CUTOFF) == (r["doc_id"] % 4 == 0) for r in held)


def test_pieces_equal_the_library_and_decode_back(spark, monkeypatch):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    texts = ["Hello world", "  two  spaces ", "line\nbreak\ttab", "日本語 😀", "", None, "ab" * 40, "a b a b", " "]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model, library = pieces.Model.load(path), sentencepiece.SentencePieceProcessor(model_file=path)
    for most in (1 << 20, 2):
        monkeypatch.setattr(pieces.frequency_floor, "__defaults__", (most,))
        for row in pieces.decode_ids(pieces.encode_texts(df, model), model).collect():
            text = texts[row["doc_id"]] or ""
            assert row["ids"] == library.encode(text) and row["decoded"] == text


def test_random_words_are_merged_as_in_the_library():
    """The words are made up, so that many of their merges compete."""
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    library, rng = sentencepiece.SentencePieceProcessor(model_file=path), random.Random(5)
    words = ["".join(rng.choices("etaoinshrdlé語", k=rng.randint(1, 90))) for _ in range(3000)]
    starts, ids = pieces.Merges.of(pieces.Model.load(path)).encode(pa.array([" " + w for w in words]))
    assert [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:], strict=True)] == library.encode(words)


def test_encoding_shuffles_no_texts(spark):
    model = pieces.Model.load(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    df = spark.createDataFrame([(1, "one two one")], "doc_id long, text string")
    assert "Exchange" not in pieces.encode_texts(df, model)._jdf.queryExecution().executedPlan().toString()


def test_long_texts_are_scored_in_slices():
    words = pa.array([np.arange(200_000)] * 3, pa.list_(pa.int64()))
    batch = pa.RecordBatch.from_arrays([pa.array([1, 2, 3]), pa.array([0, 1, 2], pa.int32()), words], ["row_key", "part", "words"])
    table = SimpleNamespace(value=(np.arange(10), np.ones((10, toxicity.PARTS + 1))))
    scored = list(toxicity._frequent_ratios(table)(iter([batch])))
    assert len(scored) == 3 and [x["total"].to_pylist() for x in scored] == [[10.0]] * 3
