"""One current verdict per utterance and configuration, from logged runs and saved files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filterlens.functions.formatting import normalised_model
from filterlens.operators.legacy import distinct_lines, parse_flag
from filterlens.operators.lookups import join_lookup

CONFIGURATION = ["model", "model_version", "policy"]


def merge_verdicts(ledger: DataFrame, runs: DataFrame, legacy_results: DataFrame, matches: DataFrame, identity: DataFrame) -> DataFrame:
    """The latest verdict on each utterance under each configuration, and how many differ from it.

    ``ledger`` must hold ``requested_at`` of the final attempt. A logged verdict counts
    before a saved one, which has no date; of saved ones the last line of the last file does.
    """
    model = normalised_model(F.col("model")).alias("model")
    configured = runs.select("run_id", model, "model_version", "policy")
    logged = join_lookup(ledger.where(F.col("state") == "result"), configured, "run_id").select(
        *CONFIGURATION, "source_id", F.col("final.blocked").alias("filtered"),
        F.struct(F.lit("log").alias("origin"), F.unix_micros("final.requested_at").alias("at"), "run_id", F.lit("").alias("file_name"), F.lit(0).cast("long").alias("line_no")).alias("order"),
    )
    lines = distinct_lines(legacy_results).select("file_name", "line_no", parse_flag(F.col("filtered")).alias("filtered"))
    linked = lines.join(matches.where("source_id is not null").select("file_name", "line_no", "source_id"), ["file_name", "line_no"])
    saved = join_lookup(linked, identity.select("file_name", model, "model_version", "policy"), "file_name").select(
        *CONFIGURATION, "source_id", "filtered",
        F.struct(F.lit("legacy").alias("origin"), F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("run_id"), "file_name", "line_no").alias("order"),
    )
    # "log" sorts after "legacy", so any logged verdict is later.
    merged = logged.unionByName(saved).groupBy(*CONFIGURATION, "source_id").agg(
        F.max(F.struct("order", "filtered")).alias("latest"), F.count("*").alias("verdicts"), F.count_if("filtered").alias("blocked")
    )
    filtered = F.col("latest.filtered")
    return merged.select(
        *CONFIGURATION, "source_id", filtered.alias("filtered"), F.col("latest.order.origin").alias("origin"), "verdicts",
        F.when(filtered, F.col("verdicts") - F.col("blocked")).otherwise(F.col("blocked")).alias("dissenting"),
    )
