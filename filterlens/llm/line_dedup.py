"""Removal of lines that repeat, exactly or but for a few words, an earlier line of the corpus.

Distinct lines meet through a segment-partition join over their words: a line cut into one
segment more than the edits allowed keeps at least one of them unchanged, so it is indexed
by its segments, and every line probes the index with the few runs of words that could be
such a segment for each length in reach. Longer lines may differ in more words. Only lines
that share such a run with another one are read again: their pairs are sifted by a
signature of their words, which spares large groups of lines that share much but differ in
several places, and verified with a banded bit-parallel edit distance. Every line is first
compared with the earliest one that shares a key; only those not near it meet the others.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filterlens.llm.common import blank_words, let, maybe_among, own_name, read, store

MAX_EDITS = 2
WORDS_PER_EDIT = 10
MIN_WORDS = 5
# Thai, kana and Chinese characters, which are written without spaces.
UNSPACED = r"\u0E00-\u0E7F\u3040-\u30FF\u3400-\u9FFF"


def spaced(line: Column) -> Column:
    """The words of a line with one space between them; characters of scripts without spaces are words of their own."""
    tidy = F.trim(F.regexp_replace(F.regexp_replace(line, f"([{UNSPACED}])", " $1 "), r"[\x20\x09-\x0D]+", " "))
    untidy = line.contains("  ") | line.startswith(" ") | line.endswith(" ") | line.rlike(rf"[\x09-\x0D{UNSPACED}]")
    return F.when(untidy, tidy).otherwise(line)


def word_count(words: Column) -> Column:
    """How many words a line has that keeps one space between them."""
    spaces = F.octet_length(words) - F.octet_length(F.replace(words, F.lit(" "), F.lit("")))
    return F.when(words == "", 0).otherwise(spaces + 1)


def line_words(line: Column) -> Column:
    """The words of a line as an array."""
    return F.array_remove(F.split(spaced(line), " "), "")


def edits_allowed(n_words: Column, max_edits: int, words_per_edit: int) -> Column:
    """How many edits the shorter of two lines allows."""
    return F.least(F.floor(n_words / words_per_edit), F.lit(max_edits)).cast("int")


def probe_places(edits: int) -> list[tuple[int, int, int, int]]:
    """Where a line may hold a segment of another within ``edits``: the edits, how much shorter the other is, the segment's number and its shift.

    With k segments before it, a segment is shifted by at most k words, seen from the
    left, and by at most ``edits`` - k seen from the right end. The line's own segments
    come first.
    """
    places = []
    for shorter in range(edits + 1):
        for k in range(edits + 1):
            shifts = range(max(-k, shorter - (edits - k)), min(k, shorter + (edits - k)) + 1)
            places += [(edits, shorter, k, shift) for shift in shifts]
    return sorted(places, key=lambda p: (p[1], p[3] != 0, p[2]))


def with_line_keys(lines: DataFrame, max_edits: int, words_per_edit: int) -> DataFrame:
    """``lines`` with their ``keys`` to probe the index; ``words`` has ``n`` words with one space between them.

    The first keys, one more than the edits that a line allows, are those of its own
    segments. Every key is an expression of its own and the limits of segments are columns,
    which lets all of them be compiled.
    """
    places = sorted((p for edits in range(max_edits, 0, -1) for p in probe_places(edits)), key=lambda p: p[1])
    limits = {f"limit_{edits}_{shorter}_{k}": F.call_function("div", (F.col("n") - shorter) * k, F.lit(edits + 1)).cast("int") for edits, shorter, k, _ in places for k in range(edits + 2)}
    allowed = {f"allowed_{shorter}": edits_allowed(F.col("n") - shorter, max_edits, words_per_edit) for _, shorter, _, _ in places}

    def key(edits: int, shorter: int, k: int, shift: int) -> Column:
        first, end = (F.col(f"limit_{edits}_{shorter}_{i}") for i in (k, k + 1))
        before = F.call_function("substring_index", "words", F.lit(" "), end + shift)
        segment = F.call_function("substring_index", before, F.lit(" "), first - end)
        fits = (F.col(f"allowed_{shorter}") == edits) & (first >= -shift) & (end <= F.col("n") - shift)
        return F.when(fits, F.xxhash64(segment, F.lit(k), F.col("n") - shorter))

    return lines.withColumns(limits | allowed).select(*lines.columns, F.array_compact(F.array(*[key(*p) for p in places])).alias("keys"))


def signature(words: Column) -> Column:
    """64 bits, each telling whether an odd number of the hashed words fell to it. An edit turns two at most."""
    one = F.lit(1).cast("long")
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(F.call_function("shiftleft", one, w.bitwiseAND(63))))


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether two arrays of words are at most ``edits`` insertions, deletions or substitutions apart.

    Bit d of state e says that the current prefix of ``a`` and the prefix of ``b`` that is
    d - ``edits`` words longer are at most e edits apart. One word of ``a`` moves all
    diagonals of the band at once.
    """
    width = 2 * edits + 1
    full = (1 << width) - 1

    def distance(words: Column) -> Column:
        left, right = words["a"], words["b"]
        masks = F.transform(
            left,
            lambda c, i: reduce(
                lambda x, y: x.bitwiseOR(y),
                [F.when(F.get(right, i + (d - edits)) == c, F.lit(1 << d)).otherwise(F.lit(0)) for d in range(width)],
            ),
        )

        def step(state: Column, mask: Column) -> Column:
            rows = [state["r0"].bitwiseAND(mask)]
            for e in range(1, edits + 1):
                before = state[f"r{e - 1}"]
                row = state[f"r{e}"].bitwiseAND(mask).bitwiseOR(before).bitwiseOR(F.shiftright(before, 1)).bitwiseOR(F.shiftleft(rows[-1], 1))
                rows.append(row.bitwiseAND(F.lit(full)))
            return F.struct(*[r.alias(f"r{e}") for e, r in enumerate(rows)])

        start = F.struct(*[F.lit(sum(1 << (edits + d) for d in range(e + 1))).alias(f"r{e}") for e in range(edits + 1)])
        last = F.aggregate(masks, start, step)[f"r{edits}"]
        final = F.element_at(F.array(*[F.lit(1 << d) for d in range(width)]), F.size(right) - F.size(left) + edits + 1)
        return last.bitwiseAND(final) != 0

    words = F.struct(a.alias("a"), b.alias("b"))
    return F.when(F.abs(F.size(a) - F.size(b)) > edits, F.lit(False)).when(a == b, F.lit(True)).otherwise(let(words, distance))


def repeats(earlier: DataFrame, later: DataFrame, texts: DataFrame, max_edits: int) -> DataFrame:
    """The ``line_key`` of every line of ``later`` that is within its edits of a preceding line of ``earlier``.

    Both hold the keys of lines, with the line's place, edits and signature.
    """
    left, right = (side.select("key", F.struct("line_key", "place", "edits", "own", "signature").alias(x)) for side, x in ((earlier, "a"), (later, "b")))
    # The shorter line of a pair is met by its own segment, and its length sets the edits.
    edits = F.when(F.col("a.own"), F.col("a.edits")).otherwise(F.col("b.edits"))
    alike = F.bit_count(F.col("a.signature").bitwiseXOR(F.col("b.signature"))) <= 2 * edits
    met = left.join(right, "key").filter((F.col("a.place") < F.col("b.place")) & (F.col("a.own") | F.col("b.own")) & alike)
    pairs = store(met.groupBy(F.col("a.line_key").alias("a"), F.col("b.line_key").alias("b")).agg(F.max(edits).alias("edits")), "line_pairs")
    lines = [texts.select(F.col("line_key").alias(x), F.col("line").alias(f"{x}_line")) for x in "ab"]
    read_again = pairs.join(lines[0], "a").join(lines[1], "b").select("b", "edits", *[line_words(F.col(f"{x}_line")).alias(f"{x}_words") for x in "ab"])
    near = reduce(lambda rest, e: F.when(F.col("edits") == e, within_edits(F.col("a_words"), F.col("b_words"), e)).otherwise(rest), range(1, max_edits + 1), F.lit(False))
    return read_again.filter(near).select(F.col("b").alias("line_key")).distinct()


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_edits: int = MAX_EDITS, words_per_edit: int = WORDS_PER_EDIT, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the lines that repeat an earlier line.

    Lines are separated by \\n and ordered by id, then by place in the text. A line of at
    least ``min_words`` words goes if an earlier line equals it, or becomes it when a few
    words are inserted, removed or replaced: one for every ``words_per_edit`` words of the
    shorter line, ``max_edits`` at most. Shorter lines and blank lines stay. Characters of
    scripts without spaces count as words.

    The text column is replaced; ``lines`` and ``lines_dropped`` count the lines of the
    text and those dropped (with a trailing underscore where ``docs`` has such a column).
    A null text stays null and has no lines. A null id comes last. Rows that repeat in id
    and text count as one document and get the same result.
    """
    text = F.col(f"`{text_col}`")
    row_key = F.xxhash64(F.col(f"`{id_col}`"), text)
    lines = docs.select(F.col(f"`{id_col}`").alias("id"), row_key.alias("row_key"), F.posexplode(F.split(text, "\n")).alias("pos", "line"))
    counted = lines.withColumn("words", spaced(F.col("line"))).withColumn("n", word_count(F.col("words")))
    order = [F.col("id").isNull().alias("none"), F.col("id"), F.col("row_key"), F.col("pos")]
    keyed = with_line_keys(counted, max_edits, words_per_edit).select(F.xxhash64("line").alias("line_key"), F.struct(*order, "n", "keys").alias("first"))
    firsts = keyed.groupBy("line_key").agg(F.min("first").alias("first")).select("line_key", "first.*").filter(F.col("n") >= min_words)
    owners = store(firsts.withColumn("edits", edits_allowed(F.col("n"), max_edits, words_per_edit)), "lines")

    place = F.struct("none", "id", "row_key", "pos")
    probing = owners.select("line_key", "edits", place.alias("place"), F.posexplode("keys").alias("at", "key"))
    # The first keys of a line, one more than its edits, are its own segments.
    own = F.col("at") <= F.col("edits")
    met = probing.groupBy("key").agg(F.min("line_key").alias("a"), F.max("line_key").alias("b"), F.bool_or(own).alias("indexed"))
    shared = store(met.filter("a != b and indexed").select("key"), "shared_keys")
    near = store(maybe_among(probing, F.col("key"), shared), "line_probes")
    wanted = near.select("line_key", "place").dropDuplicates(["line_key"])
    candidates = maybe_among(lines, F.xxhash64("line"), wanted.select("line_key"))
    found = candidates.join(wanted, (F.xxhash64("line") == F.col("line_key")) & (F.col("row_key") == F.col("place.row_key")) & (F.col("pos") == F.col("place.pos")))
    texts = store(found.select("line_key", "place", "line", signature(F.transform(line_words(F.col("line")), lambda w: F.hash(w))).alias("signature")).dropDuplicates(["line_key"]), "line_texts")

    signed = store(near.join(texts.select("line_key", "signature"), "line_key").withColumn("own", own), "signed_probes")
    # In a large group of near copies most lines are near the first one that shares a key, so only the others need all pairs.
    heads = signed.groupBy("key").agg(F.min(F.struct("place", *[c for c in signed.columns if c not in ("key", "place")])).alias("head")).select("key", "head.*")
    settled = store(repeats(heads, signed, texts, max_edits), "near_first_lines")
    later = settled.union(repeats(signed, signed.join(settled, "line_key", "left_anti"), texts, max_edits))

    kept = owners.join(later, "line_key", "left_anti").groupBy("row_key").agg(F.collect_list("pos").alias("kept"))
    names = [own_name(docs, n) for n in ("lines", "lines_dropped")]
    joined = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"), row_key.alias("row_key")).join(kept, "row_key", "left")
    parts = F.split(F.col(f"doc.`{text_col}`"), "\n")

    def stays(line: Column, i: Column) -> Column:
        return F.coalesce(F.array_contains("kept", i), F.lit(False)) | (word_count(spaced(line)) < min_words)

    cut = joined.select("doc", F.size(parts).alias("n"), F.filter(parts, stays).alias("left"))
    columns = [F.when(F.col(f"doc.`{c}`").isNotNull(), F.array_join("left", "\n")).alias(c) if c == text_col else F.col(f"doc.`{c}`").alias(c) for c in docs.columns]
    n = F.when(F.col(f"doc.`{text_col}`").isNull(), 0).otherwise(F.col("n"))
    return cut.select(*columns, n.cast("long").alias(names[0]), (n - F.coalesce(F.size("left"), F.lit(0))).cast("long").alias(names[1]))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each document's text without lines that repeat an earlier one, and how many went."""
    return drop_repeated_lines(read(spark, root, "documents").select("doc_id", "text"))
