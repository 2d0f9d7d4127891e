"""Toxicity scores from two Kneser-Ney word models, one of toxic and one of ordinary text.

A word's probability in a class follows the number of different words that it comes after
there, not its bare count, so a passage copied many times says no more than once. Rare
words fall back on what both classes share and then say little. A text is scored by the
log-likelihood ratio per word, over the whole text and in its most telling word; a
logistic curve turns both into a probability. The curve is fitted on the same labelled
texts, each scored by word models that learned from the other parts only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filterlens.llm.common import hashed, maybe_among, own_name, plain_words, read, store
from filterlens.llm.lexicon import find, frequency_floor, slices

CUTOFF = 0.7
#: Labelled texts to learn from, at most: enough for the expressions in use, whatever the size of the corpus.
FIT_ROWS = 30_000
FOLDS = 3
HELD_OUT = 1
#: Labelled texts are cut into so many parts; the curve sees each part as models of the others score it.
PARTS = 4
#: Counts that every word gets in both classes, in proportion to their size.
BACKOFF_COUNTS = 5


def fold(id_: Column) -> Column:
    """Which third of all ids an id falls in: HELD_OUT never teaches, the others do."""
    return F.pmod(F.crc32(id_.cast("string")), F.lit(FOLDS))


def part(id_: Column) -> Column:
    """Which of the PARTS an id falls in, whatever its fold."""
    return F.pmod(F.floor(F.crc32(id_.cast("string")) / FOLDS), F.lit(PARTS)).cast("int")


def word_ratios(training: DataFrame) -> DataFrame:
    """``word``, ``n`` and ``ratios`` from rows of ``toxic``, ``part`` and ``words`` (hashes).

    The first ratio is that of all rows, ratio k + 1 that of the rows outside part k. A word
    unseen there has the ratio 0.
    """
    pairs = F.transform("words", lambda w, i: F.struct(w.alias("word"), (F.hash(F.get("words", i - 1)).cast("long") * 2 + F.col("toxic")).alias("after")))
    seen = training.select(F.explode(pairs).alias("p"), F.expr("shiftleft(1, part)").alias("parts")).select("p.*", "parts")
    contexts = seen.groupBy("word", "after").agg(F.bit_or("parts").alias("parts"))
    is_toxic, models = F.pmod("after", F.lit(2)) == 1, range(PARTS + 1)
    # A context is missing outside a part if it occurs in that part only.
    inside = [F.lit(True), *[F.col("parts") != 1 << k for k in range(PARTS)]]
    sums = [F.count_if(inside[m] & (is_toxic if c == "toxic" else ~is_toxic)).alias(f"{c}{m}") for m in models for c in ("toxic", "plain")]
    counts = store(contexts.groupBy("word").agg(*sums), "word_contexts")
    figures = {"all": F.sum, "types": lambda c: F.count_if(F.col(c) > 0), "one": lambda c: F.count_if(F.col(c) == 1), "two": lambda c: F.count_if(F.col(c) == 2)}
    total = counts.agg(*[f(f"{c}{m}").alias(f"{c}{m}_{n}") for m in models for c in ("toxic", "plain") for n, f in figures.items()]).first()

    def ratio(m: int) -> Column:
        everything = max(sum(total[f"{c}{m}_all"] or 0 for c in ("toxic", "plain")), 1)
        shared, logs = (F.col(f"toxic{m}") + F.col(f"plain{m}")) / everything, []
        for c in (f"toxic{m}", f"plain{m}"):
            n, one, two = max(total[f"{c}_all"] or 0, 1), total[f"{c}_one"], total[f"{c}_two"]
            discount = min(max(one / max(one + 2 * two, 1), 0.5), 0.95)
            backoff = max(discount * total[f"{c}_types"], 1) / n
            logs.append(F.log(F.greatest(F.col(c) - discount, F.lit(0.0)) / n + backoff * shared + BACKOFF_COUNTS / everything))
        return F.when(F.col(f"toxic{m}") + F.col(f"plain{m}") > 0, logs[0] - logs[1]).otherwise(0.0)

    return counts.select("word", (F.col("toxic0") + F.col("plain0")).alias("n"), F.array(*[ratio(m) for m in models]).alias("ratios"))


def _frequent_ratios(table):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ratios = table.value
        # A batch is gone through in slices, so that memory doesn't follow the length of its texts.
        for batch in (whole.slice(a, b - a) for whole in batches for a, b in slices(whole.column("words").offsets.to_numpy())):
            words = batch.column("words")
            starts, flat = words.offsets.to_numpy(), words.values.to_numpy(zero_copy_only=False)
            flat, starts = flat[starts[0] : starts[-1]], starts - starts[0]
            at = find(keys, flat)
            known, full = at >= 0, np.diff(starts) > 0
            ends = np.concatenate([[0], np.cumsum(~known)])[starts].astype(np.int32)
            sums = []
            for model in (0, np.repeat(batch.column("part").to_numpy() + 1, np.diff(starts))):
                value = np.where(known, ratios[at, model] if len(keys) else 0.0, 0.0)
                total = np.concatenate([[0.0], np.cumsum(value)])
                most = np.full(len(batch), -np.inf)
                if full.any():
                    most[full] = np.maximum.reduceat(np.where(known, value, -np.inf), starts[:-1][full])
                sums += [pa.array(total[starts[1:]] - total[starts[:-1]]), pa.array(most)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_key"), batch.column("part"), pa.array(np.diff(starts).astype(np.int64)), *sums, pa.ListArray.from_arrays(pa.array(ends), pa.array(flat[~known]))],
                ["row_key", "part", "n", "total", "most", "other_total", "other_most", "rare"],
            )

    return run


def text_ratios(texts: DataFrame, ratios: DataFrame, unseen: float = 0.0) -> DataFrame:
    """The log-likelihood ratios of each ``row_key`` with its ``part`` and ``words``.

    ``mean`` and ``most`` follow the models of all rows, ``other_mean`` and ``other_most``
    those of the rows outside the text's own part.
    """
    floor = frequency_floor(ratios)
    frequent = ratios.filter(F.col("n") >= floor).select("word", "ratios").toArrow().sort_by("word").combine_chunks()
    values = frequent["ratios"].combine_chunks().flatten().to_numpy().reshape(-1, PARTS + 1)
    table = texts.sparkSession.sparkContext.broadcast((frequent["word"].to_numpy().astype(np.int64), values))
    schema = "row_key long, part int, n long, total double, most double, other_total double, other_most double, rare array<long>"
    scored = store(texts.select("row_key", "part", "words").mapInArrow(_frequent_ratios(table), schema), "frequent_ratios")
    others = ratios.filter(F.col("n") < floor)
    models = {"": F.col("ratios")[0], "other_": F.get("ratios", F.col("part") + 1)}
    sums = [f(ratio).alias(f"rare_{m}{n}") for m, ratio in models.items() for n, f in (("total", F.sum), ("most", F.max))]
    rare = scored.select("row_key", "part", F.explode("rare").alias("word")).join(others, "word").groupBy("row_key").agg(F.count("*").alias("seen"), *sums)
    joined = scored.withColumn("n_rare", F.size("rare")).drop("rare").dropDuplicates(["row_key"]).join(rare, "row_key", "left")
    missing = F.col("n_rare") - F.coalesce("seen", F.lit(0))
    columns = []
    for m in models:
        total = F.col(f"{m}total") + F.coalesce(f"rare_{m}total", F.lit(0.0)) + missing * unseen
        most = F.greatest(f"{m}most", f"rare_{m}most", F.when(missing > 0, F.lit(unseen)))
        columns += [F.when(F.col("n") > 0, total / F.col("n")).otherwise(unseen).alias(f"{m}mean"), F.when(F.col("n") > 0, most).otherwise(unseen).alias(f"{m}most")]
    return joined.select("row_key", *columns)


def fit_curve(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression with a small penalty, the constant first."""
    x, w = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    ridge = np.diag([0.0] + [penalty] * (len(w) - 1))

    def loss(w: np.ndarray) -> float:
        return float(np.logaddexp(0, x @ w).sum() - y @ (x @ w) + w @ ridge @ w / 2)

    for _ in range(200):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge + 1e-9 * np.eye(len(w)), x.T @ (y - p) - ridge @ w)
        while loss(w + step) > loss(w) and np.abs(step).max() > 1e-6:
            step = step / 2
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_id_col: str = "doc_id", label_col: str = "toxic", fit_rows: int = FIT_ROWS) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is toxic.

    The word models and the curve learn from ``fit_rows`` labelled ids outside the held-out
    fold, or all if there are fewer, each scored by models of the other parts. An id with
    several labels is toxic if any says so; null ids and labels are left out. Null and
    wordless texts get the score of a text of unknown words. Where there are no labels of
    both kinds to learn from, every score is 0. A taken name gets a trailing underscore.
    """
    text, id_ = F.col(f"`{text_col}`"), F.col(f"`{id_col}`")
    key, score = own_name(docs, "row_key"), own_name(docs, "score")
    keyed = docs.withColumn(key, F.xxhash64(id_, text))
    label = F.col(f"`{label_col}`")
    known = labels.filter(label.isNotNull()).groupBy(F.col(f"`{label_id_col}`").alias("label_id")).agg(F.max(label.cast("int")).alias("toxic"))
    words = hashed(plain_words(F.lower(text)))
    slim = keyed.select(F.col(key).alias("row_key"), id_.alias("id"), text.alias("text"))
    spread = F.xxhash64(F.col("label_id").cast("string"))
    teaching = store(known.filter(fold(F.col("label_id")) != HELD_OUT).orderBy(spread, "label_id").limit(fit_rows), "teaching_labels")
    # Only texts that may have a label are shuffled.
    near = maybe_among(slim.filter(fold(F.col("id")) != HELD_OUT), F.xxhash64(F.col("id").cast("string")), teaching.select(F.xxhash64(F.col("label_id").cast("string"))))
    labelled = near.join(teaching, F.col("id") == F.col("label_id"))
    ratios = word_ratios(labelled.select("toxic", part(F.col("id")).alias("part"), hashed(plain_words(F.lower("text"))).alias("words")))
    ratios = store(ratios, "word_ratios")
    scored = store(text_ratios(keyed.select(F.col(key).alias("row_key"), F.coalesce(part(id_), F.lit(0)).alias("part"), words.alias("words")), ratios), "text_ratios")

    fitting = slim.select("row_key", "id").join(teaching, F.col("id") == F.col("label_id")).join(scored, "row_key")
    rows = fitting.orderBy(F.xxhash64("row_key"), "row_key").limit(fit_rows).select("other_mean", "other_most", F.col("toxic").cast("double")).toArrow()
    if len(rows["toxic"].unique()) < 2:
        return docs.withColumn(score, F.lit(0.0))
    w = fit_curve(np.column_stack([rows["other_mean"].to_numpy(), rows["other_most"].to_numpy()]), rows["toxic"].to_numpy())
    value = 1 / (1 + F.exp(-(F.lit(float(w[0])) + F.col("mean") * float(w[1]) + F.col("most") * float(w[2]))))
    result = scored.select(F.col("row_key").alias("scored_key"), value.alias("scored_value"))
    return keyed.join(result, keyed[key] == result["scored_key"], "left").select(*[keyed[f"`{c}`"] for c in docs.columns], F.col("scored_value").alias(score))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's toxicity score, whether it was held out from learning, and the verdict."""
    scored = score_toxicity(read(spark, root, "documents").select("doc_id", "text"), read(spark, root, "labels"))
    held_out = F.coalesce(fold(F.col("doc_id")) == HELD_OUT, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= CUTOFF).cast("int").alias("predicted"))
