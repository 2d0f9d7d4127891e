"""Mining fixed phrases: word sequences that occur together far more than their parts do apart.

A phrase scores by how often it occurs against the two parts of its worst cut. Longer
phrases are only counted where they can matter. The counts of a phrase's beginning and of
its first word bound the score of everything that it grows into, and the same holds for
its end. So phrases grow from the best bounds down to a floor per language; if too few
of them survive above the floor, it is lowered, until the best ones asked for are settled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filterlens.llm.common import join_groups, read, store
from filterlens.llm.lexicon import slices

LONGEST = 4
LEAST = 30
BEST = 2000
SCALE = 2_000_000
CONTAINED = (80, 100)
MAP_BITS = 25
SLICE_BYTES = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)

# Separators end a piece and become a full stop; tabs become spaces.
CLEAN = bytes.maketrans(b",;:!?\n\x0b\x0c\r\t", b"......... ")


def _hashes(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)


def _joined_hash(parts: list[np.ndarray], start: int) -> np.ndarray:
    """A hash of word sequences, given the hashes of their first, second, ... words."""
    total = np.full(len(parts[0]), start, np.uint64)
    for part in parts:
        total = (total ^ part) * MIX
        total ^= total >> np.uint64(29)
    return total


def _slot(total: np.ndarray) -> np.ndarray:
    return (total >> np.uint64(64 - MAP_BITS)).astype(np.int64)


def _lang_hash(lang: str) -> int:
    return int(pd.util.hash_array(np.array([lang], object))[0])


def _slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for phrases in batches:
        for lang, group in phrases.groupby("lang"):
            words = [pd.util.hash_array(np.array(w, object)) for w in zip(*group["phrase"].str.split(" "), strict=True)]
            slot = _slot(_joined_hash(words, _lang_hash(lang)))
            yield pd.DataFrame({"at": slot >> 6, "bit": slot & 63, "grows": group["grows"], "ends": group["ends"]})


def bit_maps(phrases: DataFrame) -> np.ndarray:
    """Three bit maps of fixed size over phrases of one length: all, those marked ``grows``, and ``ends``.

    A phrase that isn't among them may be found there, which costs a needless count only.
    """
    at = phrases.select("lang", "phrase", "grows", "ends").mapInPandas(_slots, "at long, bit int, grows boolean, ends boolean")
    bit = F.expr("shiftleft(1L, bit)")
    words = at.groupBy("at").agg(F.bit_or(bit).alias("all"), *[F.bit_or(F.when(F.col(c), bit).otherwise(0)).alias(c) for c in ("grows", "ends")]).toPandas()
    maps = np.zeros((3, 1 << (MAP_BITS - 6)), np.int64)
    maps[:, words["at"].to_numpy(np.int64)] = words[["all", "grows", "ends"]].to_numpy(np.int64).T
    return maps.view(np.uint8)


def _starts(texts: pa.Array) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))])


def _among(bits: np.ndarray, slot: np.ndarray) -> np.ndarray:
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 > 0


def _counted(lang: str, texts: list[bytes], size: int, maps: np.ndarray | None) -> pa.RecordBatch:
    clean = b".".join(texts).lower().translate(CLEAN).replace(b".", b" . ")
    words = pa.array(clean.split(), pa.binary()).dictionary_encode()
    codes, names = words.indices.to_numpy(zero_copy_only=False), words.dictionary
    inside = (codes != pc.index(names, pa.scalar(b".", pa.binary())).as_py()).astype(np.int64)
    # A phrase may start wherever all of its words lie before the next separator.
    ahead = np.concatenate([[0], np.cumsum(inside)])
    first = np.flatnonzero(ahead[size:] - ahead[:-size] == size) if len(codes) >= size else np.zeros(0, np.int64)
    if maps is not None and len(first):
        hashes = _hashes(names)
        parts = [hashes[codes[first + k]] for k in range(size)]
        edge = min(size - 1, 2)
        head, tail, start, end = (_slot(_joined_hash(p, _lang_hash(lang))) for p in (parts[:edge], parts[-edge:], parts[:-1], parts[1:]))
        first = first[_among(maps[0], head) & _among(maps[0], tail) & (_among(maps[1], start) | _among(maps[2], end))]
    key = codes[first].astype(np.int64)
    for k in range(1, size):
        # Numbering what was found so far keeps the keys small, whatever the length.
        key = pd.factorize(key)[0].astype(np.int64) * len(names) + codes[first + k]
    number, found = pd.factorize(key)
    where = np.zeros(len(found), np.int64)
    where[number] = first
    spelled = [names.take(pa.array(codes[where + k])).cast(pa.string()) for k in range(size)]
    phrase = pc.binary_join_element_wise(*spelled, " ") if size > 1 else spelled[0]
    counts = np.bincount(number, minlength=len(found)).astype(np.int64)
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), phrase, pa.array(counts)], ["lang", "phrase", "a"])


def count_phrases(texts: DataFrame, size: int, maps: np.ndarray | None = None) -> DataFrame:
    """How often each phrase of ``size`` words occurs per ``lang``, for phrases with parts in ``maps``.

    The first map holds the frequent words or word pairs that a phrase must begin and end with.
    One of the other two must hold the phrase without its last or without its first word.
    """
    shared = texts.sparkSession.sparkContext.broadcast(maps)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                texts = batch.column("text").filter(pc.equal(langs.indices, code)).cast(pa.binary())
                for a, b in slices(_starts(texts), SLICE_BYTES):
                    yield _counted(lang, texts[a:b].to_pylist(), size, shared.value)

    counts = texts.mapInArrow(run, "lang string, phrase string, a long")
    return counts.groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def score_phrases(phrases: DataFrame, size: int, counts: DataFrame) -> DataFrame:
    """``phrases`` of ``size`` words with their worst cut, and bounds for what grows from them.

    ``counts`` holds the phrases that may be their parts. ``l`` and ``r`` are the counts of the
    parts left and right of the cut, ``score`` is null if some part isn't in ``counts``.
    ``grow_bound`` limits the score of all phrases that start with this one, ``end_bound`` of
    those that end with it.
    """
    words = F.split("phrase", " ")
    sides = [F.struct(F.lit(f"{side}{k}").alias("side"), F.array_join(F.slice(words, at, n), " ").alias("part")) for k in range(1, size) for side, at, n in (("l", 1, k), ("r", k + 1, size - k))]
    parts = phrases.select("lang", "phrase", "a", F.inline(F.array(*sides)))
    uses = parts.groupBy("lang", "part").agg(F.count("*").alias("uses"))
    known = store(counts.select("lang", F.col("phrase").alias("part"), F.col("a").alias("f")).join(uses, ["lang", "part"]), "phrase_parts")
    found, _ = join_groups(parts, known, ["lang", "part"], "uses", F.col("phrase"))
    by_side = found.groupBy("lang", "phrase", "a").agg(*[F.max(F.when(F.col("side") == f"{side}{k}", F.col("f"))).alias(f"{side}{k}") for k in range(1, size) for side in "lr"])

    def ratio(a: str, both: str) -> Column:
        return F.expr(f"{SCALE} * cast({a} as decimal(20,0)) div cast({both} as decimal(20,0))")

    cuts = [F.struct(ratio("a", f"l{k} + r{k}").alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in range(1, size)]
    complete = F.expr(" and ".join(f"l{k} is not null and r{k} is not null" for k in range(1, size)))
    worst = by_side.withColumn("cut", F.when(complete, F.array_min(F.array(*cuts))))
    return worst.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", ratio("a", "a + l1").alias("grow_bound"), ratio("a", f"a + r{size - 1}").alias("end_bound"))


def score_floors(pairs: DataFrame, wanted: int) -> DataFrame:
    """Per language, the score that ``wanted`` of its word pairs reach; 0 if it has fewer."""
    at_score = pairs.groupBy("lang", "score").agg(F.count("*").alias("pairs"))
    reached = F.sum("pairs").over(Window.partitionBy("lang").orderBy(F.desc("score")))
    return at_score.withColumn("reached", reached).groupBy("lang").agg(F.coalesce(F.max(F.when(F.col("reached") >= wanted, F.col("score"))), F.lit(0)).alias("floor"))


def surviving(phrases: DataFrame) -> DataFrame:
    """``phrases`` without those that mostly occur inside a longer one.

    It suffices to look at phrases with one word more: they are at least as frequent as
    any longer ones that contain them.
    """
    words = F.split("phrase", " ")
    inner = F.array(*[F.array_join(F.slice(words, at, F.size(words) - 1), " ") for at in (1, 2)])
    longer = phrases.filter(F.size(words) > 2).select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("inside"))
    part, whole = CONTAINED
    apart = F.col("inside").isNull() | (F.col("inside") * whole < F.col("a") * part)
    return phrases.join(longer, ["lang", "phrase"], "left").filter(apart).drop("inside")


def best_phrases(phrases: DataFrame, best: int) -> DataFrame:
    """The first ``best`` phrases of every language with their ``rank``; ties go by count, then spelling."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    some = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order))
    near = phrases.withColumn("rank", some).filter(F.col("rank") <= best)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    return near.withColumn("rank", rank).filter(F.col("rank") <= best)


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = LONGEST, least: int = LEAST, best: int = BEST) -> DataFrame:
    """The ``best`` fixed phrases of two to ``longest`` words of every language.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often the parts of its worst
    cut do, ``n`` how many words the language has; the score is 2,000,000 a / (l + r).
    Phrases rarer than ``least`` don't count, nor do those that occur inside a longer phrase
    in 80 % of cases or more. Upper and lower case of A to Z are the same, and no phrase
    spans a line end or one of ``.,;:!?``. A null language is ``und``; null and empty texts
    have no words. Repeated rows count again, and other columns don't matter.
    """
    texts = docs.select(F.coalesce(F.col(f"`{lang_col}`"), F.lit("und")).alias("lang"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    frequent = F.when(F.col("a") >= least, F.col("phrase"))
    counted = store(count_phrases(texts, 1).groupBy("lang", frequent.alias("phrase")).agg(F.sum("a").alias("a")), "words")
    totals, words = counted.groupBy("lang").agg(F.sum("a").alias("n")), counted.filter("phrase is not null")
    maps = bit_maps(words.withColumns({"grows": F.lit(True), "ends": F.lit(True)}))
    counted = store(count_phrases(texts, 2, maps).filter(F.col("a") >= least), "phrase_counts")
    pairs = store(score_phrases(counted, 2, words), "phrases")

    wanted = 2 * best
    while True:
        floors = store(score_floors(pairs, wanted), "score_floors")
        grown, known = pairs, words.unionByName(pairs.select(*words.columns))
        found, maps = pairs, None
        for size in range(3, longest + 1):
            marked = grown.join(floors, "lang").withColumns({"grows": F.col("grow_bound") >= F.col("floor"), "ends": F.col("end_bound") >= F.col("floor")})
            # Not all phrases of three words or more are counted, so only pairs can rule out a longer one.
            marked_maps = bit_maps(marked)
            maps = marked_maps if maps is None else np.stack([maps[0], *marked_maps[1:]])
            counted = store(count_phrases(texts, size, maps).filter(F.col("a") >= least), "phrase_counts")
            grown = store(score_phrases(counted, size, known), "phrases")
            known, found = known.unionByName(grown.select(*words.columns)), found.unionByName(grown)
        settled = store(surviving(found).join(floors, "lang").filter(F.col("score") >= F.col("floor")), "settled_phrases")
        survivors = settled.groupBy("lang").agg(F.count("*").alias("survivors"))
        short = floors.filter("floor > 0").join(survivors, "lang", "left").filter(F.coalesce("survivors", F.lit(0)) < best)
        if short.isEmpty():
            return best_phrases(settled, best).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        wanted *= 4


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 best fixed phrases of every language in the documents."""
    return mine_phrases(read(spark, root, "documents"))
