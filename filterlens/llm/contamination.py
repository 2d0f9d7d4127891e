"""Benchmark passages in a corpus, found through a positional inverted index.

The index stores where each benchmark term stands in each document. A passage is looked
up by its two rarest terms: their postings, shifted by their places in the passage, must
meet in one document. What remains is compared word by word with the text. Everything is
a DataFrame expression.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filterlens.llm.common import hashed, let, own_name, plain_words, read, store

WINDOW = 13
SHARE = 20
SLOP = 2


def folded_words(text: Column) -> Column:
    """Words of letters and digits with A-Z in lower case; other characters stay as they are."""
    return plain_words(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def passages(items: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """Every window of ``width`` consecutive words of every item; a shorter item is one window."""

    def starts(w: Column) -> Column:
        return F.sequence(F.lit(0), F.greatest(F.size(w) - width, F.lit(0)))

    windows = let(folded_words(F.col(f"`{text_col}`")), lambda w: F.transform(starts(w), lambda i: F.slice(w, i + 1, width)))
    rows = items.select(F.col(f"`{id_col}`").cast("string").alias("item"), F.explode(windows).alias("words"))
    return rows.filter("item is not null and size(words) > 0").select("item", "words", F.xxhash64("words").alias("passage")).distinct()


def posting_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Where the given terms stand: ``term``, ``row_key`` and ``pos``, for ``docs`` of ``row_key`` and ``text``."""
    tokens = docs.select("row_key", F.posexplode(folded_words(F.col("text"))).alias("pos", "word"))
    return tokens.select(F.xxhash64("word").alias("term"), "row_key", "pos").join(terms, "term")


def rarest_terms(windows: DataFrame, index: DataFrame) -> DataFrame:
    """The two rarest terms of each passage and their places in it; passages with a term that the corpus lacks go."""
    terms = windows.select("passage", "words", F.posexplode("words").alias("place", "word")).withColumn("term", F.xxhash64("word"))
    counts = index.groupBy("term").count()
    ranked = terms.join(counts, "term", "left").groupBy("passage").agg(
        F.first("words").alias("words"),
        F.sort_array(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "place", "term"))).alias("terms"),
    )
    second = F.coalesce(F.get("terms", F.lit(1)), F.col("terms")[0])
    return ranked.filter(F.col("terms")[0]["count"] > 0).select("passage", "words", F.col("terms")[0].alias("rare"), second.alias("next"))


def find_passages(docs: DataFrame, windows: DataFrame, slop: int = 0) -> DataFrame:
    """Documents that hold a passage: ``row_key`` and ``found``, a list of places.

    ``docs`` has ``row_key`` and ``text``; ``windows`` comes from ``passages``. Each place
    has ``start`` and ``size`` in words, the ``passage`` and ``exact``. With ``slop`` over
    0, places are also found where all words of the passage stand within ``slop`` words of
    the place that its rarest term gives it, in any order (``exact`` is then false).
    """
    distinct = store(windows.select("passage", "words").dropDuplicates(["passage"]), "passages")
    terms = store(distinct.select(F.explode(hashed(F.col("words"))).alias("term")).distinct(), "passage_terms")
    index = store(posting_index(docs, terms), "postings")
    rare = store(rarest_terms(distinct, index), "rarest_terms")

    first = index.join(rare.select(F.col("rare.term").alias("term"), F.col("rare.place").alias("place"), "next", "passage"), "term")
    expected = first.select("row_key", "passage", (F.col("pos") - F.col("place")).alias("start"), F.col("next.term").alias("term"), F.explode(F.sequence(F.col("pos") - F.col("place") + F.col("next.place") - slop, F.col("pos") - F.col("place") + F.col("next.place") + slop)).alias("pos"))
    following = index.join(rare.select(F.col("next.term").alias("term")).distinct(), "term", "left_semi")
    met = expected.join(following, ["row_key", "term", "pos"]).filter("start >= 0" if not slop else f"start >= -{slop}").select("row_key", "passage", "start").distinct()
    words = "words" if slop else F.lit(None).cast("array<string>").alias("words")
    places = met.join(rare.select("passage", words, F.size("words").alias("size")), "passage").groupBy("row_key").agg(F.collect_list(F.struct("start", "size", "passage", "words")).alias("places"))
    places = store(places, "places")

    def check(doc: Column) -> Column:
        def place(p: Column) -> Column:
            exact = (p["start"] >= 0) & (F.xxhash64(F.slice(doc, F.greatest(p["start"], F.lit(0)) + 1, p["size"])) == p["passage"])
            low = F.greatest(p["start"] - slop, F.lit(0))
            near = F.size(F.array_except(p["words"], F.slice(doc, low + 1, p["start"] + p["size"] + slop - low))) == 0 if slop else F.lit(False)
            return F.struct(p["start"].alias("start"), p["size"].alias("size"), p["passage"].alias("passage"), exact.alias("exact"), near.alias("near"))

        return F.filter(F.transform("places", place), lambda p: p["exact"] | p["near"])

    found = docs.join(places, "row_key").select("row_key", let(folded_words(F.col("text")), check).alias("found")).filter(F.size("found") > 0)
    return found.select("row_key", F.transform("found", lambda p: p.dropFields("near")).alias("found")).dropDuplicates(["row_key"])


def covered(places: Column) -> Column:
    """How many words the given places cover together."""
    spans = F.sort_array(F.transform(places, lambda p: F.struct(p["start"].alias("start"), (p["start"] + p["size"]).alias("end"))))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(
        spans,
        start,
        lambda a, s: F.struct(F.greatest(a["end"], s["end"]).alias("end"), (a["n"] + F.greatest(s["end"] - F.greatest(a["end"], s["start"]), F.lit(0))).alias("n")),
        lambda a: a["n"],
    )


def mark_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", width: int = WINDOW, share: int = SHARE, slop: int = 0) -> DataFrame:
    """``docs`` with the benchmark items that each text repeats.

    Adds ``n_words``; ``n_hit``, the words inside any exact copy of ``width`` consecutive
    words of an item; ``items``, the sorted ids (as strings) of those items;
    ``near_items``, those met only in other order or with up to ``slop`` words between;
    and ``contaminated``, true if at least one word in ``share`` is hit. A taken name gets
    a trailing underscore.

    An item shorter than ``width`` must occur whole. Null or wordless texts hit nothing and
    items without words or id are never met. Rows that repeat in id and text get the same
    result, and so do items that repeat.
    """
    text = F.col(f"`{text_col}`")
    key = own_name(docs, "row_key")
    keyed = docs.withColumn(key, F.xxhash64(F.col(f"`{id_col}`"), text))
    windows = store(passages(items, item_id_col, item_text_col, width), "item_passages")
    slim = keyed.select(F.col(key).alias("row_key"), text.alias("text")).filter(text.isNotNull())
    found = store(find_passages(slim, windows, slop), "passages_found")
    exact = F.filter("found", lambda p: p["exact"])
    met = found.select("row_key", F.explode("found").alias("p")).select("row_key", "p.passage", "p.exact").distinct()
    ids = met.join(windows.select("passage", "item"), "passage").groupBy("row_key", "item").agg(F.max("exact").alias("exact"))
    ids = ids.groupBy("row_key").agg(*[F.sort_array(F.collect_list(F.when(F.col("exact") == e, F.col("item")))).alias(n) for n, e in (("items", True), ("near_items", False))])
    hits = found.select("row_key", covered(exact).cast("long").alias("n_hit")).join(ids, "row_key").select(F.col("row_key").alias("hit_key"), F.struct("n_hit", "items", "near_items").alias("hit"))

    names = {n: own_name(docs, n) for n in ("n_words", "n_hit", "items", "near_items", "contaminated")}
    counted = keyed.withColumn(names["n_words"], F.size(folded_words(text)).cast("long"))
    joined = counted.join(hits, counted[key] == hits["hit_key"], "left")
    none = F.array().cast("array<string>")
    n_hit = F.coalesce("hit.n_hit", F.lit(0).cast("long"))
    return joined.select(
        *[counted[f"`{c}`"] for c in docs.columns],
        counted[names["n_words"]],
        n_hit.alias(names["n_hit"]),
        *[F.coalesce(f"hit.{n}", none).alias(names[n]) for n in ("items", "near_items")],
        ((n_hit > 0) & (share * n_hit >= counted[names["n_words"]])).alias(names["contaminated"]),
    )


def documents_with_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which; ids are given as a digest."""
    marked = mark_contaminated(read(spark, root, "documents").select("doc_id", "text"), read(spark, root, "benchmark"), slop=SLOP)
    digest = F.sha2(F.array_join("items", ","), 256)
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated", F.size("near_items").cast("long").alias("n_near_items"))
