"""Bootstrap confidence intervals for block rates and policy differences.

A block verdict is binary, so resampling a run's rows with replacement only changes
how many of its n rows are blocked: a bootstrap replicate of the rate is a
Binomial(n, k/n) draw divided by n. The data are therefore reduced to (n, k) per
run and class by one Spark aggregation, and the replicates are drawn per group with
numpy inside ``applyInPandas``, seeded by the group so results are reproducible.
Policies of one model are compared on samples that overlap, so their difference is drawn
from counts of utterances by both verdicts: blocked, passed or not answered.
No row is resampled or moved twice, whatever the size of the log.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filterlens.functions.labels import coarse_class
from filterlens.functions.formatting import normalised_model
from filterlens.operators.lookups import join_lookup

BOOTSTRAP_SCHEMA = (
    "model string, model_version string, category_big string, policy_a string, policy_b string, "
    "run_a long, run_b long, estimate double, lower double, upper double, replicates int"
)


def _paired_differences(shared: pd.DataFrame, a: int, b: int, replicates: int, rng: np.random.Generator) -> np.ndarray:
    """Replicates of the rate of run ``a`` less that of run ``b``, drawn by utterance."""
    counts = np.zeros((3, 3))  # not answered, passed, blocked
    for verdicts, utterances in zip(shared["verdicts"], shared["utterances"]):
        by_run = {v["run_id"]: 1 + int(v["filtered"]) for v in verdicts}
        counts[by_run.get(a, 0), by_run.get(b, 0)] += utterances
    counts[0, 0] = 0
    drawn = rng.multinomial(int(counts.sum()), counts.ravel() / counts.sum(), replicates).reshape(-1, 3, 3)
    of_a, of_b = drawn.sum(axis=2), drawn.sum(axis=1)
    return of_a[:, 2] / np.maximum(of_a[:, 1:].sum(axis=1), 1) - of_b[:, 2] / np.maximum(of_b[:, 1:].sum(axis=1), 1)


def _intervals(replicates: int, confidence: float, seed: int):
    tail = (1.0 - confidence) / 2.0

    def per_group(pdf: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["policy", "run_id"], na_position="first").reset_index(drop=True)
        key = f"{seed}|{pdf.model[0]}|{pdf.model_version[0]}|{pdf.category_big[0]}"
        rng = np.random.default_rng(zlib.crc32(key.encode()))
        out = []
        for row in pdf.itertuples(index=False):
            p = row.k / row.n if row.n else 0.0
            lo, hi = np.quantile(rng.binomial(int(row.n), p, replicates) / max(int(row.n), 1), [tail, 1 - tail])
            out.append((row.model, row.model_version, row.category_big, row.policy, None, row.run_id, None,
                        p, float(lo), float(hi), replicates))
        rows = list(pdf[pdf.compared].itertuples(index=False))
        for i, a in enumerate(rows):
            for b in rows[i + 1:]:
                lo, hi = np.quantile(_paired_differences(shared, a.run_id, b.run_id, replicates, rng), [tail, 1 - tail])
                est = (a.k / a.n if a.n else 0.0) - (b.k / b.n if b.n else 0.0)
                out.append((a.model, a.model_version, a.category_big, a.policy, b.policy, a.run_id, b.run_id,
                            est, float(lo), float(hi), replicates))
        return pd.DataFrame(out, columns=[c.split()[0] for c in BOOTSTRAP_SCHEMA.split(", ")])

    return per_group


def block_rate_bootstrap(
    results: DataFrame, runs: DataFrame, compared: DataFrame, replicates: int = 2000, confidence: float = 0.95, seed: int = 17
) -> DataFrame:
    """Percentile bootstrap intervals per run and class, and for policy differences.

    Rows with ``policy_b`` null are one run's block rate, for each of ``runs``; the others
    are the difference ``rate(policy_a) - rate(policy_b)`` between two runs of the same
    model and version. Only the runs in ``compared``, one
    per policy, enter the differences.
    """
    chosen = compared.select("run_id", F.lit(True).alias("compared"))
    config = runs.join(chosen, "run_id", "left").select(
        "run_id", normalised_model(F.col("model")).alias("model"), "model_version", "policy",
        F.coalesce("compared", F.lit(False)).alias("compared"))
    counts = (
        results.select("run_id", coarse_class(F.col("category")).alias("category_big"), "filtered")
        .groupBy("run_id", "category_big")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("filtered")).alias("k"))
    )
    keyed = join_lookup(counts, config, "run_id")
    group = ["model", "model_version", "category_big"]
    judged = join_lookup(results, config.where("compared"), "run_id").groupBy(*group[:2], coarse_class(F.col("category")).alias("category_big"), "source_id").agg(
        F.sort_array(F.collect_list(F.struct("run_id", "filtered"))).alias("verdicts")
    )
    shared = judged.groupBy(*group, "verdicts").agg(F.count("*").alias("utterances"))
    # Both sides stem from the run settings; fresh columns tell them apart.
    shared = shared.select(*[F.col(c).alias(c) for c in shared.columns])
    return keyed.groupBy(*group).cogroup(shared.groupBy(*group)).applyInPandas(_intervals(replicates, confidence, seed), BOOTSTRAP_SCHEMA)
