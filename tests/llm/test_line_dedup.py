"""Line removal against an edit distance computed for all pairs of lines."""

from __future__ import annotations

import random

import pytest

from filterlens.llm.line_dedup import drop_repeated_lines


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, c in enumerate(a, 1):
        new = [i]
        for j, d in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return row[-1]


@pytest.mark.parametrize("most", [1, 2, 3])
def test_equals_brute_force(spark, most):
    rng = random.Random(most)
    lines = [["".join(rng.choice("abcé") for _ in range(rng.randint(1, 4))) for _ in range(rng.choice([3, 5, 9, 10, 11, 19, 20, 21, 30, 32]))] for _ in range(30)]

    def changed(line):
        words = list(line)
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 4])):
            at, kind = rng.randrange(len(words)), rng.choice("dis")
            words[at : at + (kind != "i")] = [] if kind == "d" and len(words) > 1 else [rng.choice("abc")]
        return " ".join(words)

    rows = [(i, "\n".join(changed(rng.choice(lines)) if rng.random() < 0.9 else "" for _ in range(rng.randint(1, 6)))) for i in range(80)] + [(900, None), (901, "")]
    got = {r["doc_id"]: tuple(r)[1:] for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), max_edits=most).collect()}
    seen = []
    for i, text in rows:
        if text is None:
            assert got[i] == (None, 0, 0)
            continue
        left = []
        for line in text.split("\n"):
            words = line.split()
            if len(words) >= 5:
                repeats = any(distance(words, m) <= min(most, min(len(words), len(m)) // 10) for m in seen)
                seen.append(words)
                if repeats:
                    continue
            left.append(line)
        assert got[i] == ("\n".join(left), text.count("\n") + 1, text.count("\n") + 1 - len(left))


def test_long_passage_with_a_replaced_word_and_lines_without_spaces(spark):
    passage = [f"word{i}" for i in range(100)]
    chinese = "今天天气很好我们去公园散步"
    rows = [(1, " ".join(passage)), (2, " ".join([*passage[:50], "anotherlongword", *passage[51:]])), (3, chinese), (4, chinese + "\n短"), (5, chinese.replace("公", "花"))]
    got = {r["doc_id"]: r["text"] for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: " ".join(passage), 2: "", 3: chinese, 4: "短", 5: ""}
