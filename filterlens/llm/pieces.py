"""Encoding and decoding of texts with a SentencePiece model.

A model's pieces never reach over the end of a word, so words are encoded on their own, the
frequent ones once for the whole corpus. For a byte-pair model, the characters of many words
are merged side by side, in order of rank. For a unigram model, a word's substrings, up to
the length of the longest piece, are joined to the piece table; the matches are the edges of
the word's lattice, and a fold over them picks the likeliest path. The results are those of
the model's own library.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filterlens.llm.common import hashed, let, own_name, read, store
from filterlens.llm.lexicon import find, frequency_floor, ragged, slices

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"
UNIGRAM, BYTE_PAIR = 1, 2
NORMAL, UNKNOWN, BYTE = 1, 2, 6
MOST_PIECES = 1 << 20
BEGINNING = 3
UNKNOWN_PENALTY = 10.0
SYMBOL_BITS = 22
NO_MERGE = 1 << 30


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = varint()
        if tag & 7 == 0:
            yield tag >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or varint()
            yield tag >> 3, data[at : at + size]
            at += size


@dataclass(frozen=True)
class Model:
    """A piece table: text, score and kind of each id, and how words are put together."""

    kind: int
    texts: list[str]
    scores: list[float]
    kinds: list[int]

    @classmethod
    def parse(cls, data: bytes) -> Model:
        texts, scores, kinds, kind = [], [], [], UNIGRAM
        for field, value in _fields(data):
            if field == 1:
                piece = dict(_fields(value))
                texts.append(piece[1].decode())
                scores.append(struct.unpack("<f", piece.get(2, bytes(4)))[0])
                kinds.append(piece.get(3, NORMAL))
            elif field == 2:
                kind = dict(_fields(value)).get(3, UNIGRAM)
            elif field == 3:
                rules = dict(_fields(value))
                if rules.get(2) or rules.get(4, 1) or not rules.get(3, 1) or not rules.get(5, 1):
                    raise ValueError("only models that leave texts as they are and mark the first word are supported")
        if kind not in (UNIGRAM, BYTE_PAIR) or len(texts) > MOST_PIECES or 4 in kinds:
            raise ValueError("only unigram and byte-pair models without user-defined pieces are supported")
        if any(k == NORMAL and MARK in t.lstrip(MARK) for t, k in zip(texts, kinds, strict=True)):
            raise ValueError("a piece reaches over the end of a word")
        return cls(kind, texts, scores, kinds)

    @classmethod
    def load(cls, path: str) -> Model:
        with open(path, "rb") as file:
            return cls.parse(file.read())

    def byte_ids(self) -> list[int]:
        """The ids that stand for the 256 bytes, or the unknown piece's for models without them."""
        ids = {t: i for i, (t, k) in enumerate(zip(self.texts, self.kinds, strict=True)) if k == BYTE}
        return [ids[f"<0x{b:02X}>"] for b in range(256)] if ids else [self.kinds.index(UNKNOWN)]

    def pieces(self, spark: SparkSession) -> DataFrame:
        rows = [(t, i, s) for i, (t, s, k) in enumerate(zip(self.texts, self.scores, self.kinds, strict=True)) if k == NORMAL]
        return spark.createDataFrame(rows, "piece string, id int, score double")

    def apart(self) -> str:
        """ASCII characters that no piece puts together with any character but these and the mark.

        A word can be cut where a run of them begins or ends, since no piece reaches over it.
        """
        found = {chr(c) for c in range(128) if not chr(c).isalpha()} - {" "}
        joined = [set(t) - {MARK} for t, k in zip(self.texts, self.kinds, strict=True) if k == NORMAL]
        while mixed := set().union(*[chars & found for chars in joined if chars & found and chars - found]):
            found -= mixed
        return "".join(sorted(found))

    def bytes_of(self) -> tuple[np.ndarray, np.ndarray]:
        """What each id decodes to, end to end, and where each begins."""
        parts = [bytes([int(t[3:5], 16)]) if k == BYTE else t.replace(MARK, " ").encode() if k == NORMAL else " ⁇ ".encode() if k == UNKNOWN else b"" for t, k in zip(self.texts, self.kinds, strict=True)]
        return np.frombuffer(b"".join(parts), np.uint8), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


@dataclass(frozen=True)
class Merges:
    """The merges of a byte-pair model as sorted arrays, which encode many words at once.

    A symbol is the id of a piece, or a number beyond all ids for a character that occurs in
    pieces only. A pair of symbols is one number, its left one shifted by SYMBOL_BITS.
    """

    characters: np.ndarray
    symbols: np.ndarray
    pairs: np.ndarray
    made: np.ndarray
    ranks: np.ndarray
    n_pieces: int
    byte_ids: list[int]

    @classmethod
    def of(cls, model: Model) -> Merges:
        ids = {t: i for i, (t, k) in enumerate(zip(model.texts, model.kinds, strict=True)) if k == NORMAL}
        symbols = dict(ids)
        for character in sorted(set("".join(ids))):
            symbols.setdefault(character, len(model.texts) + len(symbols))
        ranks = {score: rank for rank, score in enumerate(sorted(set(model.scores), reverse=True))}
        halves = [(t, t[:k], t[k:]) for t in ids for k in range(1, len(t)) if t[:k] in symbols and t[k:] in symbols]
        merges = np.array(sorted((symbols[x] << SYMBOL_BITS | symbols[y], ids[t], ranks[model.scores[ids[t]]]) for t, x, y in halves), np.int64).reshape(-1, 3)
        characters = np.array(sorted((ord(t), n) for t, n in symbols.items() if len(t) == 1), np.int64).reshape(-1, 2)
        return cls(*characters.T.copy(), *merges.T.copy(), len(model.texts), model.byte_ids())

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        at = find(self.pairs, np.where((left < 0) | (right < 0), -1, left << SYMBOL_BITS | right))
        return np.where(at >= 0, self.ranks[at] if len(self.ranks) else NO_MERGE, NO_MERGE)

    def _merged(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The symbols left of words of these ``sizes``, with the word and the first character of each.

        Every round makes the best merge of each word, the leftmost among equals, and lets
        the words go that have none left.
        """
        word, place, done = np.arange(len(sizes)), np.arange(len(symbols)), []
        ends = np.cumsum(sizes)
        ranks = np.append(self._ranks(symbols[:-1], symbols[1:]), NO_MERGE)
        ranks[ends - 1] = NO_MERGE
        while len(word):
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), ends - sizes)
            merges = best >> 32 < NO_MERGE
            kept = np.repeat(merges, sizes)
            done.append((np.repeat(word, sizes)[~kept], symbols[~kept], place[~kept]))
            at = best[merges] & 0xFFFFFFFF
            symbols[at] = self.made[find(self.pairs, symbols[at] << SYMBOL_BITS | symbols[at + 1])]
            kept[at + 1] = False
            at = np.cumsum(kept)[at] - 1
            symbols, place, ranks, word, sizes = symbols[kept], place[kept], ranks[kept], word[merges], sizes[merges] - 1
            ends = np.cumsum(sizes)
            before, after = at[at > ends - sizes], at[at < ends - 1]
            ranks[at] = NO_MERGE
            ranks[before - 1] = self._ranks(symbols[before - 1], symbols[before])
            ranks[after] = self._ranks(symbols[after], symbols[after + 1])
        word, symbols, place = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        return word[order], symbols[order], place[order]

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each word begin, with the end of the last, and the ids. No word may be empty."""
        if not len(words):
            return np.zeros(1, np.int64), np.zeros(0, np.int32)
        codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.int64)
        at = find(self.characters, np.where(codes == ord(" "), ord(MARK), codes))
        word, symbols, place = self._merged(np.where(at >= 0, self.symbols[at], -1), pc.utf8_length(words).to_numpy().astype(np.int64))
        spelled = (symbols < 0) | (symbols >= self.n_pieces)
        others, which = np.unique(codes[place[spelled]], return_inverse=True)
        spellings = [[self.byte_ids[b] for b in chr(c).encode()] if len(self.byte_ids) > 1 else self.byte_ids for c in others]
        lengths = np.array([len(x) for x in spellings], np.int64)
        sizes = np.ones(len(symbols), np.int64)
        sizes[spelled] = lengths[which]
        to = np.concatenate([[0], np.cumsum(sizes)])
        ids = np.zeros(to[-1], np.int32)
        ids[to[:-1][~spelled]] = symbols[~spelled]
        ids[ragged(to[:-1][spelled], sizes[spelled])] = np.array([i for x in spellings for i in x], np.int32)[ragged((np.cumsum(lengths) - lengths)[which], sizes[spelled])]
        return to[np.searchsorted(word, np.arange(len(words) + 1))], ids


def marked_words(text: Column, apart: str = "") -> Column:
    """The words of a text, each with the spaces before it; one space is put before the text.

    Runs of the characters in ``apart`` are words of their own.
    """
    own = "".join(f"\\x{ord(c):02X}" for c in apart)
    word = f"(?:[{own}]++|[^ {own}]++)" if own else "[^ ]++"
    return F.when(F.length(text) > 0, F.regexp_extract_all(F.concat(F.lit(" "), text), F.lit(f" *+{word}| ++$"), 0)).otherwise(F.array().cast("array<string>"))


def lattice(words: DataFrame, model: Model) -> DataFrame:
    """``words`` with their ``edges``: ``start``, ``end``, ``id`` and ``score`` of every piece that fits.

    Single characters always have an edge; its id is null where the model has no such piece.
    Only substrings as long as some piece that begins with the same characters are cut.
    """
    # The piece table is part of the model and holds at most MOST_PIECES rows, so both tables made from it are broadcast.
    pieces = model.pieces(words.sparkSession)
    longer = pieces.filter(F.length("piece") >= BEGINNING).groupBy(F.xxhash64(F.substring("piece", 1, BEGINNING)).alias("beginning")).agg(F.collect_set(F.length("piece")).alias("sizes"))
    starts = words.withColumn("marked", F.translate("word", " ", MARK)).withColumn("start", F.explode(F.sequence(F.lit(0), F.length("word") - 1)))
    starts = starts.join(F.broadcast(longer), F.xxhash64(F.substring(F.col("marked"), F.col("start") + 1, F.lit(BEGINNING))) == F.col("beginning"), "left")
    short = F.array(*[F.lit(size) for size in range(1, BEGINNING)])
    cuts = starts.withColumn("size", F.explode(F.when(F.col("sizes").isNull(), short).otherwise(F.concat(short, "sizes")))).filter(F.col("start") + F.col("size") <= F.length("word"))
    cuts = cuts.select(*words.columns, "start", (F.col("start") + F.col("size")).alias("end"), F.substring(F.col("marked"), F.col("start") + 1, F.col("size")).alias("piece"))
    # Numbers are looked up faster than strings; the text is compared afterwards.
    table = F.broadcast(pieces.select(F.xxhash64("piece").alias("key"), F.col("piece").alias("text"), "id", "score"))
    found = cuts.join(table, F.xxhash64("piece") == F.col("key"), "left")
    edges = found.select(*words.columns, "start", "end", *[F.when(F.col("piece") == F.col("text"), F.col(c)).alias(c) for c in ("id", "score")]).filter("id is not null or end = start + 1")
    return edges.groupBy(*words.columns).agg(F.collect_list(F.struct("start", "end", "id", "score")).alias("edges"))


def _likeliest(edges: Column, length: Column, unknown: float) -> Column:
    """The edges of the path with the greatest sum of scores; of equal ones, that with the longest last piece."""
    none = F.array().cast("array<struct<start:int,end:int,id:int,score:double>>")

    def step(best: Column, end: Column) -> Column:
        reached = F.transform(
            F.filter(edges, lambda e: e["end"] == end),
            lambda e: F.struct((F.get(best, e["start"])["total"] + F.coalesce(e["score"], F.lit(unknown))).alias("total"), (e["end"] - e["start"]).alias("size"), e.alias("edge")),
        )
        return let(F.array_max(reached), lambda top: F.concat(best, F.array(F.struct(top["total"].alias("total"), F.concat(F.get(best, top["edge"]["start"])["path"], F.array(top["edge"])).alias("path")))))

    start = F.array(F.struct(F.lit(0.0).alias("total"), none.alias("path")))
    return F.element_at(F.aggregate(F.sequence(F.lit(1), length), start, step), -1)["path"]


def encode_words(words: DataFrame, model: Model) -> DataFrame:
    """``words`` with their piece ``ids``; the column ``word`` is unique and keeps leading spaces."""
    if model.kind == BYTE_PAIR:
        merges = words.sparkSession.sparkContext.broadcast(Merges.of(model))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                starts, ids = merges.value.encode(batch.column("word"))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids))], [*batch.schema.names, "ids"])

        return words.mapInArrow(run, T.StructType([*words.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType()))]))
    length = F.length("word")
    unknown = min(s for s, k in zip(model.scores, model.kinds, strict=True) if k == NORMAL) - UNKNOWN_PENALTY
    path = _likeliest(F.col("edges"), length, unknown)
    in_order = F.sort_array(F.transform(path, lambda e: F.struct(e["start"].alias("start"), e["id"].alias("id"))))
    byte_ids = model.byte_ids()

    def ids_of(word: Column, edge: Column) -> Column:
        if len(byte_ids) == 1:
            return F.array(F.coalesce(edge["id"], F.lit(byte_ids[0])))
        digits = F.hex(F.encode(F.substring(word, edge["start"] + 1, F.lit(1)), "UTF-8"))
        table = F.lit(byte_ids)
        spelled = F.transform(F.sequence(F.lit(1), F.length(digits), F.lit(2)), lambda k: F.get(table, F.conv(F.substring(digits, k, F.lit(2)), 16, 10).cast("int")))
        return F.when(edge["id"].isNotNull(), F.array(edge["id"])).otherwise(spelled)

    return lattice(words, model).select(*words.columns, F.flatten(F.transform(in_order, lambda e: ids_of(F.col("word"), e))).alias("ids"))


def _rare_places(table):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = table.value[0]
        for batch in batches:
            words = batch.column("words")
            starts, flat = words.offsets.to_numpy(), words.values.to_numpy(zero_copy_only=False)
            flat, starts = flat[starts[0] : starts[-1]], starts - starts[0]
            rare = np.flatnonzero(find(keys, flat) < 0)
            owner = np.searchsorted(starts, rare, "right") - 1
            row_key = batch.column("row_key").to_numpy(zero_copy_only=False)[owner]
            yield pa.RecordBatch.from_arrays([pa.array(row_key), pa.array((rare - starts[owner]).astype(np.int32)), pa.array(flat[rare])], ["row_key", "place", "key"])

    return run


def _assembled(table, width: int, names: list[str], merges=None):
    """Puts the ids of each text together; words that aren't in ``table`` are merged here or, without ``merges``, listed in the last column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, firsts, pieces = table.value
        for whole in batches:
            limits = whole.column(width).offsets.to_numpy()
            for a, b in slices(limits):
                batch = whole.slice(a, b - a)
                words, rare = batch.column(width), batch.column(width + 1)
                starts, ends = words.offsets.to_numpy(), rare.offsets.to_numpy()
                flat, starts = words.values.to_numpy(zero_copy_only=False)[starts[0] : starts[-1]], starts - starts[0]
                at = find(keys, flat)
                known = at >= 0
                others = rare.values.slice(ends[0], ends[-1] - ends[0])
                if merges:
                    place = np.flatnonzero(~known)
                    _, first, which = np.unique(flat[place], return_index=True, return_inverse=True)
                    begins, values = merges.value.encode(others.take(pa.array(place[first])))
                    begins, lengths = begins[:-1][which], np.diff(begins)[which]
                else:
                    place = np.repeat(starts[:-1], np.diff(ends)) + others.field("place").to_numpy(zero_copy_only=False)
                    lists = others.field("ids")
                    begins, values = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False)
                    begins, lengths = begins[:-1], np.diff(begins)
                sizes = np.where(known, np.diff(firsts)[at] if len(keys) else 0, 0)
                sizes[place] = lengths
                to = np.concatenate([[0], np.cumsum(sizes)])
                ids = np.zeros(to[-1], np.int32)
                ids[ragged(to[:-1][known], sizes[known])] = pieces[ragged(firsts[at[known]], sizes[known])]
                ids[ragged(to[place], sizes[place])] = values[ragged(begins, sizes[place])]
                yield pa.RecordBatch.from_arrays([*batch.columns[:width], pa.ListArray.from_arrays(pa.array(to[starts].astype(np.int32)), pa.array(ids))], names)

    return run


def _with_rare_ids(docs: DataFrame, row_key: Column, words: Column, encoded: DataFrame, table) -> DataFrame:
    """A struct ``doc`` of each row, and the places and ids of its words that aren't in ``table``, from ``encoded``."""
    places = docs.select(row_key.alias("row_key"), hashed(words).alias("words")).mapInArrow(_rare_places(table), "row_key long, place int, key long")
    rare = places.join(encoded, "key").groupBy("row_key").agg(F.collect_list(F.struct("place", "ids")).alias("rare"))
    doc = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    none = F.array().cast("array<struct<place:int,ids:array<int>>>")
    return docs.select(doc, row_key.alias("row_key")).join(rare, "row_key", "left").select("doc", F.coalesce("rare", none).alias("rare"))


def encode_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids``, the piece ids of each text (a taken name gets a trailing underscore).

    The ids of a byte-pair model equal those of its own library. A null or empty text has none.
    Characters without a piece are spelled in bytes, or are unknown in a model that has no
    byte pieces. Rows that repeat are encoded alike. Texts are never cut.
    """
    text, apart, merging = F.col(f"`{text_col}`"), model.apart(), model.kind == BYTE_PAIR
    words = docs.select(F.explode(marked_words(text, apart)).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    # Merging a word where it stands costs less than a join, so only words that repeat are looked up.
    counted = store(words.filter("n > 1") if merging else encode_words(words, model), "word_counts")
    floor = frequency_floor(counted)
    frequent = counted.filter(F.col("n") >= floor)
    frequent = (encode_words(frequent, model) if merging else frequent).select(F.xxhash64("word").alias("key"), "ids").toArrow().sort_by("key").combine_chunks()
    ids = frequent["ids"].combine_chunks() if len(frequent) else pa.array([], pa.list_(pa.int32()))
    ids = ids.chunk(0) if isinstance(ids, pa.ChunkedArray) else ids
    context = docs.sparkSession.sparkContext
    table = context.broadcast((frequent["key"].to_numpy().astype(np.int64), ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False).astype(np.int32)))

    hashes, rare = own_name(docs, "words"), own_name(docs, "rare")
    if merging:
        ready = docs.withColumn(rare, marked_words(text, apart)).select(*[F.col(f"`{c}`") for c in docs.columns], hashed(F.col(rare)).alias(hashes), rare)
    else:
        others = counted.filter(F.col("n") < floor).select(F.xxhash64("word").alias("key"), "ids")
        joined = _with_rare_ids(docs, F.xxhash64(F.col(f"`{id_col}`"), text), marked_words(text, apart), others, table)
        ready = joined.select(*[F.col(f"doc.`{c}`") for c in docs.columns], hashed(marked_words(F.col(f"doc.`{text_col}`"), apart)).alias(hashes), F.col("rare").alias(rare))
    schema = T.StructType([*docs.schema.fields, T.StructField(own_name(docs, "ids"), T.ArrayType(T.IntegerType()))])
    return ready.mapInArrow(_assembled(table, len(docs.columns), schema.names, context.broadcast(Merges.of(model)) if merging else None), schema)


def decode_ids(df: DataFrame, model: Model, ids_col: str = "ids") -> DataFrame:
    """``df`` with ``decoded``, the text that its piece ids stand for; null ids give null.

    Bytes that form no character become U+FFFD.
    """
    name = own_name(df, "decoded")
    data, firsts = model.bytes_of()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for a, b in slices(whole.column(ids_col).offsets.to_numpy()):
                batch = whole.slice(a, b - a)
                ids = batch.column(ids_col)
                starts = ids.offsets.to_numpy()
                flat, starts = ids.values.to_numpy(zero_copy_only=False)[starts[0] : starts[-1]], starts - starts[0]
                sizes = np.diff(firsts)[flat]
                raw = data[ragged(firsts[flat], sizes)].tobytes()
                ends = np.concatenate([[0], np.cumsum(sizes)])[starts]
                texts = [raw[x:y].decode("utf-8", "replace").removeprefix(" ") for x, y in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False))], [*batch.schema.names, name])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(name, T.StringType())]))


def encoded_documents(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Each document's piece ids, and whether decoding them gives the text back.

    ``model_file`` defaults to a byte-pair model in the folder that TOKENIZER_DIR names.
    """
    model = Model.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    decoded = decode_ids(encode_texts(read(spark, root, "documents").select("doc_id", "text"), model), model)
    return decoded.select("doc_id", "ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))
