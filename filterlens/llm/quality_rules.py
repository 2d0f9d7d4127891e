"""Quality rules whose cutoffs are proven on labelled documents to reject few good ones.

Every rule compares one statistic of a text with a cutoff. For each stratum and rule all
cutoffs of a fixed ladder are tested on the labelled rows: a cutoff is safe if so few good
documents beyond it would be too unlikely, by the exact binomial tail, were its true
share of false rejections over the limit. The error chance is divided by the number of
tests and the limit by the number of rules, so that all bounds hold together. Everything
is a DataFrame expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filterlens.llm.common import blank_words, let, read, store

FALSE_REJECTIONS = 0.05
ERROR_CHANCE = 0.05
GOOD_PER_BAD = 10
MIN_WORDS = 10
REPEATED_PERCENT = 20
SPAN = 5
SYMBOLS = "#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

#: Statistic of each rule, and the cutoffs tried; a document fails above the cutoff.
RULES = {
    "symbols per word": (lambda s: s["n_symbols"] / s["n_words"], [0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 1.0, 2.0]),
    "share of repeated lines": (lambda s: s["n_dup_lines"] / F.greatest(s["n_lines"], F.lit(1)), [0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.7]),
    "share of repeated words": (lambda s: s["n_repeat_words"] / s["n_words"], [0.02, 0.05, 0.1, 0.15]),
    "long words": (lambda s: s["word_chars"] / s["n_words"], [4.5, 5.0, 5.5, 6.0, 6.5, 7.0, 7.5, 8.0, 9.0, 10.0, 12.0, 15.0]),
    "short words": (lambda s: -s["word_chars"] / s["n_words"], [-4.5, -4.0, -3.5, -3.0, -2.5, -2.0]),
}


def repeated_words(words: Column, span: int = SPAN) -> Column:
    """How many words lie in runs of ``span`` words that occur at least twice in the list."""
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - span), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(span)]))

    def places(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda r, i: (r["run"] == F.get(ordered, i - 1)["run"]) | (r["run"] == F.get(ordered, i + 1)["run"]))
        return F.sort_array(F.transform(twice, lambda r: r["at"]))

    def count(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda r, i: F.struct(r.alias("run"), i.alias("at"))))
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        covered = F.aggregate(let(ordered, places), start, lambda a, at: F.struct((at + span).alias("end"), (a["n"] + F.least(F.lit(span), at + span - a["end"])).alias("n")), lambda a: a["n"])
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(covered)

    return F.when(F.size(words) < span, 0).otherwise(let(runs, count))


def text_statistics(text: Column) -> Column:
    """Counts of words, their characters, symbols, lines with words, repeated lines and repeated words."""

    def counts(t: Column) -> Column:
        lines = F.filter(F.split(t, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        of_words = let(blank_words(t), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"), repeated_words(w).cast("long").alias("n_repeat_words")))
        of_lines = let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
        symbols = (F.length(t) - F.length(F.translate(t, SYMBOLS, ""))).cast("long")
        return F.struct(of_words.alias("words"), of_lines.alias("lines"), symbols.alias("n_symbols"))

    return let(F.coalesce(text, F.lit("")), counts)


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with their text statistics; columns of these names are replaced. Null text counts as empty."""
    kept = [c for c in docs.columns if c.lower() not in STATISTICS]
    s = docs.select(*[F.col(f"`{c}`") for c in kept], text_statistics(F.col(f"`{text_col}`")).alias("n_words"))
    at = {"n_words": "words", "word_chars": "words", "n_repeat_words": "words", "n_lines": "lines", "n_dup_lines": "lines"}
    return s.select(*[F.col(f"`{c}`") for c in kept], *[F.col(f"n_words.{at[n]}.{n}" if n in at else f"n_words.{n}").alias(n) for n in STATISTICS])


def _columns() -> dict[str, Column]:
    return {n: F.col(n) for n in STATISTICS}


def base_failed() -> Column:
    """Too few words, or too many of them in repeated runs."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """The chance of at most ``k`` successes in ``n`` trials of chance ``p``, summed term by term in logarithms."""
    odds = math.log(p / (1 - p))
    first = n * math.log1p(-p)
    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))

    def step(a: Column, i: Column) -> Column:
        term = a["term"] + F.log((n - i + 1) / i) + odds
        high, low = F.greatest(a["sum"], term), F.least(a["sum"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("sum"))

    total = F.aggregate(steps, F.struct(first.alias("term"), first.alias("sum")), step, lambda a: F.exp(a["sum"]))
    return F.when(k > n * p, F.lit(1.0)).otherwise(total)


def safe_cutoffs(labelled: DataFrame, limit: float = FALSE_REJECTIONS, error: float = ERROR_CHANCE, good_per_bad: float = GOOD_PER_BAD) -> DataFrame:
    """The best safe cutoff per ``stratum`` and ``rule``, from measured rows with ``stratum`` and ``good``.

    Of the safe cutoffs, that one is taken whose rejected bad rows most outweigh the good
    ones, a good row counting ``good_per_bad`` times; there is none where nothing is gained.
    """
    strata = labelled.agg(F.count_distinct(F.coalesce("stratum", F.lit("")))).first()[0]
    tests = max(strata, 1) * sum(len(ladder) for _, ladder in RULES.values())

    def passed(value: Column, ladder: list[float]) -> Column:
        return F.filter(F.array(*map(F.lit, ladder)), lambda cutoff: value > cutoff)

    steps = F.array(*[F.struct(F.lit(name).alias("rule"), passed(value(_columns()), ladder).alias("passed")) for name, (value, ladder) in RULES.items()])
    sizes = labelled.groupBy("stratum").agg(F.count_if("good").alias("n_good"))
    beyond = labelled.select("stratum", "good", F.explode(steps).alias("s")).select("stratum", "good", "s.rule", F.array_max("s.passed").alias("cutoff")).filter("cutoff is not null")
    counts = beyond.groupBy("stratum", "rule", "cutoff").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    upward = Window.partitionBy("stratum", "rule").orderBy(F.desc("cutoff"))
    totals = counts.select("stratum", "rule", "cutoff", F.sum("good").over(upward).alias("good"), F.sum("bad").over(upward).alias("bad"))
    joined = totals.alias("t").join(sizes.alias("n"), F.col("t.stratum").eqNullSafe(F.col("n.stratum"))).select("t.*", "n_good")
    safe = joined.filter(binomial_tail(F.col("good"), F.col("n_good"), limit / len(RULES)) <= error / tests)
    gain = F.col("bad") - good_per_bad * F.col("good")
    return safe.filter(gain > 0).groupBy("stratum", "rule").agg(F.max_by("cutoff", F.struct(gain, F.col("cutoff"))).alias("cutoff"))


def judge(measured: DataFrame, cutoffs: DataFrame, stratum_col: str) -> DataFrame:
    """Measured rows with ``base_failed``, the names of the rules they ``failed`` and ``kept``."""
    by_stratum = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    joined = measured.join(by_stratum, F.col(f"`{stratum_col}`").eqNullSafe(F.col("stratum")), "left")
    failed = F.array_compact(F.array(*[F.when((F.col("n_words") > 0) & (value(_columns()) > F.col("cutoffs")[name]), F.lit(name)) for name, (value, _) in RULES.items()]))
    return joined.select(*[measured[f"`{c}`"] for c in measured.columns], base_failed().alias("base_failed"), failed.alias("failed")).withColumn("kept", ~F.col("base_failed") & (F.size("failed") == 0))


def apply_quality_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang", label_id_col: str = "doc_id", label_col: str = "quality") -> DataFrame:
    """``docs`` without their text, with statistics and a verdict; labels of 1 mark good documents.

    Rows that fail the base rules are rejected and teach nothing. An id with several labels
    is good if any says so; null ids and labels are left out. Null is a stratum of its own.
    Without labels only the base rules reject. Columns named as the added ones are replaced.
    """
    added = ("base_failed", "failed", "kept", "stratum", "cutoffs")
    measured = store(measure(docs.drop(*[c for c in added if c in docs.columns and c != stratum_col]), text_col).drop(text_col), "text_statistics")
    good = labels.filter(F.col(f"`{label_col}`").isNotNull()).groupBy(F.col(f"`{label_id_col}`").alias("label_id")).agg((F.max(F.col(f"`{label_col}`")) == 1).alias("good"))
    labelled = measured.filter(~base_failed()).join(good, F.col(f"`{id_col}`") == F.col("label_id"))
    stats = labelled.select(F.col(f"`{stratum_col}`").alias("stratum"), "good", *STATISTICS)
    return judge(measured, store(safe_cutoffs(stats), "cutoffs"), stratum_col)


def documents_by_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's text statistics and whether the quality rules keep it."""
    judged = apply_quality_rules(read(spark, root, "documents").select("doc_id", "text", "lang"), read(spark, root, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed")
