"""From raw documents to piece ids: the stages that make a training corpus.

Each stage takes the documents that the one before it left, and all but the last return
the columns of documents. ``run`` writes what every stage returns to the shared folder
and reads it again for the next, so a stage is never repeated for a lost executor.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filterlens.llm import contamination, line_dedup, near_duplicates, pieces, toxicity
from filterlens.llm.common import read, store


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose toxicity score is below the cutoff."""
    scored = toxicity.score_toxicity(docs, read(spark, root, "labels"))
    return scored.filter(F.col(scored.columns[-1]) < toxicity.CUTOFF).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines that repeat an earlier one; a document left without any word goes."""
    has_words = F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    left = line_dedup.drop_repeated_lines(docs)
    dropped = F.col(left.columns[-1])
    kept = left.filter(has_words | (dropped == 0)).select(*docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every class of near copies."""
    marked = near_duplicates.similar_texts(docs)
    return marked.filter(F.col(marked.columns[-1])).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that do not repeat benchmark items."""
    marked = contamination.mark_contaminated(docs, read(spark, root, "benchmark"))
    return marked.filter(~F.col(marked.columns[-1])).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The piece ids of every document."""
    model = pieces.Model.load(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    return pieces.encode_texts(docs.select("doc_id", "text"), model).select("doc_id", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The encoded corpus made from the table ``documents`` under ``root``."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
