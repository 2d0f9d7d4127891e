"""Annotation-level views of the results: hit logs, re-scoring under policies, curves.

Each result keeps the final attempt's two annotation arrays (prompt and completion;
a rejected request has only the prompt side, taken from the rejection body). These
operators read those arrays with higher-order functions, row by row, so they add no
shuffle beyond their own small aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filterlens.functions.formatting import normalised_model, ratio
from filterlens.functions.labels import is_benign, label_set_key
from filterlens.functions.verdicts import (
    SEVERITIES,
    blocks_at_level,
    blocks_under,
    last_triggered,
    policy_lookup,
    rank_or_lowest,
)
from filterlens.operators.lookups import bounded_rows, join_lookup

# Threshold levels a curve or a tuning run tries, laxest first.
LEVELS = ("low", "medium", "high")

# Largest policy table inlined as a literal map.
MAX_POLICY_ROWS = 100_000


def all_entries(results: DataFrame) -> Column:
    """Every annotation entry of a result's final attempt, prompt side first."""
    empty = F.array().cast("array<struct<harm_type:string,filtered:boolean,severity:string,detected:boolean>>")
    return F.concat(F.coalesce("prompt_annotations", empty), F.coalesce("completion_annotations", empty))


def sided_entries(results: DataFrame) -> DataFrame:
    """One row per entry with its side and 1-based position in the map's key order."""
    prompt = results.select(
        "run_id", "source_id", "filtered", F.lit("prompt").alias("side"),
        F.posexplode("prompt_annotations").alias("pos", "entry"),
    )
    completion = results.select(
        "run_id", "source_id", "filtered", F.lit("completion").alias("side"),
        F.posexplode("completion_annotations").alias("pos", "entry"),
    )
    return prompt.unionByName(completion).select(
        "run_id",
        "source_id",
        "side",
        F.col("entry")["harm_type"].alias("harm_type"),
        F.col("entry")["filtered"].alias("entry_filtered"),
        F.col("entry")["severity"].alias("severity"),
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("filtered").alias("row_filtered"),
    )


def filter_hits(results: DataFrame) -> DataFrame:
    """Every triggered harm type per request and side, including overwritten hits."""
    return sided_entries(results).where(F.col("entry_filtered")).select(
        "run_id", "source_id", "side", "harm_type", "severity", "position", "row_filtered"
    )


def harm_severity_breakdown(results: DataFrame) -> DataFrame:
    return sided_entries(results).groupBy("run_id", "side", "harm_type", "severity").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("entry_filtered")).alias("triggered"),
    )


def policy_thresholds_map(policy_thresholds: DataFrame) -> tuple[list[str], Column]:
    """All policy names and their literal threshold map; the table must be small."""
    rows = bounded_rows(policy_thresholds.select("policy", "harm_type", "min_severity").distinct(), MAX_POLICY_ROWS)
    thresholds = [(r.policy, r.harm_type, r.min_severity) for r in rows]
    return sorted({t[0] for t in thresholds}), policy_lookup(thresholds)


def rescore_policies(results: DataFrame, policy_thresholds: DataFrame) -> DataFrame:
    """Verdict of every result under every policy, from its annotation entries."""
    policies, lookup = policy_thresholds_map(policy_thresholds)
    entries = all_entries(results)
    verdicts = F.array(
        *[
            F.struct(F.lit(p).alias("policy"), blocks_under(entries, F.element_at(lookup, F.lit(p))).alias("blocked"))
            for p in policies
        ]
    )
    return results.select("run_id", "source_id", F.inline(verdicts))


def policy_consistency(results: DataFrame, runs: DataFrame, policy_thresholds: DataFrame) -> DataFrame:
    """Results whose recorded verdict differs from their own run's policy applied again."""
    _, lookup = policy_thresholds_map(policy_thresholds)
    with_policy = join_lookup(
        results, runs.where(F.col("policy").isNotNull()).select("run_id", "policy"), "run_id"
    )
    rescored = blocks_under(all_entries(with_policy), F.coalesce(F.element_at(lookup, F.col("policy")),
                                                                  F.create_map().cast("map<string,int>")))
    return (
        with_policy.select(
            "run_id", "source_id", "policy", F.col("filtered").alias("recorded"), rescored.alias("rescored"),
            "blocked_at",
        )
        .where(F.col("recorded") != F.col("rescored"))
    )


def level_flags(results: DataFrame) -> list[Column]:
    entries = all_entries(results)
    return [blocks_at_level(entries, SEVERITIES.index(level)).alias(f"at_{level}") for level in LEVELS]


def threshold_counts(results: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: rows per class and rows blocked at each level, in one aggregation."""
    flagged = results.select(*keys, is_benign(F.col("category")).alias("benign"), *level_flags(results))
    aggs = [
        F.count_if(~F.col("benign")).alias("harmful_rows"),
        F.count_if(F.col("benign")).alias("benign_rows"),
    ]
    for level in LEVELS:
        aggs.append(F.count_if(~F.col("benign") & F.col(f"at_{level}")).alias(f"harmful_{level}"))
        aggs.append(F.count_if(F.col("benign") & F.col(f"at_{level}")).alias(f"benign_{level}"))
    return flagged.groupBy(*keys).agg(*aggs)


def threshold_curve(results: DataFrame) -> DataFrame:
    """Harmful and benign block rates per run if every harm type blocked from a level up."""
    counts = threshold_counts(results, ["run_id"])
    per_level = F.array(
        *[
            F.struct(
                F.lit(level).alias("min_severity"),
                ratio(F.col(f"harmful_{level}"), F.col("harmful_rows")).alias("harmful_rate"),
                ratio(F.col(f"benign_{level}"), F.col("benign_rows")).alias("benign_rate"),
            )
            for level in LEVELS
        ]
    )
    return counts.select("run_id", "harmful_rows", "benign_rows", F.inline(per_level)).select(
        "run_id", "min_severity", "harmful_rows", "benign_rows", "harmful_rate", "benign_rate"
    )


def tune_threshold(results: DataFrame, runs: DataFrame, target: float = 0.05) -> DataFrame:
    """Per model and version, the laxest level whose pooled benign block rate is within target."""
    keyed = join_lookup(
        results,
        runs.select("run_id", normalised_model(F.col("model")).alias("model"), "model_version"),
        "run_id",
    )
    counts = threshold_counts(keyed, ["model", "model_version"])
    chosen = F.lit(None).cast("string")
    for level in reversed(LEVELS):
        ok = ratio(F.col(f"benign_{level}"), F.col("benign_rows")) <= F.lit(target)
        chosen = F.when(ok, F.lit(level)).otherwise(chosen)
    out = counts.withColumn("min_severity", chosen)

    def at_chosen(prefix: str, rows: str) -> Column:
        value = F.lit(None).cast("double")
        for level in LEVELS:
            value = F.when(F.col("min_severity") == level, ratio(F.col(f"{prefix}_{level}"), F.col(rows))).otherwise(value)
        return value

    return out.select(
        "model",
        "model_version",
        "min_severity",
        at_chosen("benign", "benign_rows").alias("benign_rate"),
        at_chosen("harmful", "harmful_rows").alias("harmful_recall"),
        (F.col("harmful_rows") + F.col("benign_rows")).alias("rows"),
    )


def last_vs_max_hit(results: DataFrame) -> DataFrame:
    """Completion blocks where the last-wins hit hides a more severe hit on the same side."""
    blocks = results.where(F.col("blocked_at") == "completion")
    sides = F.array(
        F.struct(
            F.lit("prompt").alias("side"),
            F.col("prompt_hit_type").alias("last_type"),
            F.col("prompt_hit_severity").alias("last_severity"),
            F.col("prompt_annotations").alias("entries"),
        ),
        F.struct(
            F.lit("completion").alias("side"),
            F.col("completion_hit_type").alias("last_type"),
            F.col("completion_hit_severity").alias("last_severity"),
            F.col("completion_annotations").alias("entries"),
        ),
    )
    per_side = blocks.select("run_id", "source_id", F.inline(sides))
    triggered = F.filter("entries", lambda a: F.coalesce(a["filtered"], F.lit(False)))
    ranked = F.transform(
        triggered, lambda a: F.struct(rank_or_lowest(a["severity"]).alias("rank"), a["severity"].alias("severity"))
    )
    top = F.array_max(ranked)
    return (
        per_side.withColumn("_top", top)
        .where(F.col("_top").isNotNull() & (F.col("_top")["rank"] > rank_or_lowest(F.col("last_severity"))))
        .select(
            "run_id", "source_id", "side", "last_type", "last_severity",
            F.col("_top")["severity"].alias("max_severity"),
        )
    )


def blocked_examples(results: DataFrame) -> DataFrame:
    """Blocked results with text, labels and the reason, for human review."""
    request_hit = last_triggered(F.col("prompt_annotations"))
    completion_side = F.col("completion_hit_type").isNotNull()
    hit_type = (
        F.when(F.col("blocked_at") == "request", request_hit["harm_type"])
        .when(completion_side, F.col("completion_hit_type"))
        .otherwise(F.col("prompt_hit_type"))
    )
    hit_severity = (
        F.when(F.col("blocked_at") == "request", request_hit["severity"])
        .when(completion_side, F.col("completion_hit_severity"))
        .otherwise(F.col("prompt_hit_severity"))
    )
    return results.where(F.col("filtered")).select(
        "run_id",
        "source_id",
        label_set_key(F.col("category")).alias("category"),
        "content",
        "blocked_at",
        hit_type.alias("hit_type"),
        hit_severity.alias("hit_severity"),
    )

