"""Models of the filter's behaviour: a block predictor and per-run label effects.

The predictor trains with Spark ML on the results table, the effects on counts per label
set. Held-out evaluation splits by utterance (a hash of ``source_id``), so no utterance is seen in
training under one run and tested under another.
"""

from __future__ import annotations

from math import erfc, sqrt

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, HashingTF, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filterlens.functions.formatting import normalised_model, ratio, run_name
from filterlens.operators.lookups import join_lookup
from filterlens.sources import results_io

# Share of utterances held out for testing, in fifths of the hash space.
HOLDOUT_FIFTHS = 1
# Probability bins used to compute a per-run AUC without ranking a whole run in one task.
AUC_BINS = 1000


def _held_out() -> F.Column:
    return F.pmod(F.xxhash64(F.lit("holdout"), F.col("source_id")), F.lit(5)) < HOLDOUT_FIFTHS


def training_frame(results: DataFrame, runs: DataFrame) -> DataFrame:
    """Results with the deployment and policy of their run and a 0/1 label."""
    config = runs.select(
        "run_id",
        run_name(normalised_model(F.col("model")), F.col("model_version"), F.col("policy")).alias("deployment"),
    )
    return join_lookup(results.select("run_id", "source_id", "content", "category", "filtered"), config, "run_id").select(
        "run_id",
        "source_id",
        F.coalesce("content", F.lit("")).alias("content"),
        "category",
        "deployment",
        F.col("filtered").cast("double").alias("label"),
        _held_out().alias("held_out"),
    )


def block_predictor_pipeline() -> Pipeline:
    """Text tokens (hashed), label names (multi-hot) and deployment (one-hot) into a logistic model."""
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="content", outputCol="tokens", pattern=r"\s+", toLowercase=True),
            HashingTF(inputCol="tokens", outputCol="text_features", numFeatures=1 << 16),
            CountVectorizer(inputCol="category", outputCol="label_features", binary=True),
            StringIndexer(inputCol="deployment", outputCol="deployment_index", handleInvalid="keep"),
            OneHotEncoder(inputCols=["deployment_index"], outputCols=["deployment_features"], handleInvalid="keep"),
            VectorAssembler(
                inputCols=["text_features", "label_features", "deployment_features"], outputCol="features"
            ),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


def block_predictor(results: DataFrame, runs: DataFrame) -> DataFrame:
    """Train on four fifths of the utterances, report held-out quality per run.

    Per run: held-out rows, blocked share, accuracy, the accuracy of always
    predicting the run's majority verdict, and AUC from binned probabilities. The rows are
    written first, since every stage of the model reads them again.
    """
    frame = results_io.written(training_frame(results, runs), "training_rows")
    model = block_predictor_pipeline().fit(frame.where(~F.col("held_out")))
    scored = model.transform(frame.where(F.col("held_out"))).select(
        "run_id", "label", "prediction", vector_to_array("probability")[1].alias("p")
    )
    per_run = scored.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sum("label").cast("long").alias("blocked"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )
    per_run = per_run.withColumn(
        "majority_accuracy",
        F.greatest(ratio(F.col("blocked"), F.col("test_rows")), 1 - ratio(F.col("blocked"), F.col("test_rows"))),
    )
    return per_run.join(binned_auc(scored), "run_id", "left").select(
        "run_id", "test_rows", "blocked", "accuracy", "majority_accuracy", "auc"
    )


def binned_auc(scored: DataFrame) -> DataFrame:
    """AUC per run from probability histograms of positives and negatives.

    Rows are counted into ``AUC_BINS`` bins per run (an aggregation), and the
    area is summed over the bins; ties within a bin count half, as in the exact
    rank statistic.
    """
    bins = scored.select(
        "run_id", F.least(F.floor(F.col("p") * AUC_BINS), F.lit(AUC_BINS - 1)).alias("bin"), "label"
    ).groupBy("run_id", "bin").agg(
        F.sum("label").alias("pos"), F.sum(1 - F.col("label")).alias("neg")
    )
    below = Window.partitionBy("run_id").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    area = bins.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0.0)))
    return area.groupBy("run_id").agg(
        ratio(
            F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))),
            F.sum("pos") * F.sum("neg"),
        ).alias("auc")
    )


def _effects(prior_sd: float):
    def fit(sets: pd.DataFrame) -> pd.DataFrame:
        """A logistic fit of one run's label sets, weighted by their rows."""
        names = sorted({c for classes in sets["classes"] for c in classes})
        has = np.array([[c in classes for c in names] for classes in sets["classes"]], float).reshape(len(sets), -1)
        x, n, k = np.column_stack([np.ones(len(sets)), has]), sets["n"].to_numpy(float), sets["k"].to_numpy(float)
        prior, w = np.diag([1e-6, *[prior_sd**-2] * len(names)]), np.zeros(len(names) + 1)

        def loss(w: np.ndarray) -> float:
            return float(n @ np.logaddexp(0, x @ w) - k @ (x @ w) + w @ prior @ w / 2)

        while True:
            p = 1 / (1 + np.exp(-(x @ w)))
            curvature = x.T @ (x * (n * p * (1 - p))[:, None]) + prior
            step = np.linalg.solve(curvature, x.T @ (k - n * p) - prior @ w)
            while loss(w + step) > loss(w) and np.abs(step).max() > 1e-8:
                step /= 2
            w = w + step
            if np.abs(step).max() <= 1e-8:
                break
        errors = np.sqrt(np.diag(np.linalg.inv(curvature)))[1:]
        return pd.DataFrame({
            "run_id": sets["run_id"].iat[0], "class_name": names, "log_odds": w[1:], "std_error": errors,
            "p_value": [erfc(abs(z) / sqrt(2)) for z in w[1:] / errors], "rows_with_class": (has.T @ n).astype(int), "odds_ratio": np.exp(w[1:]),
        })

    return fit


def label_block_effects(results: DataFrame, prior_sd: float = 3.0) -> DataFrame:
    """Per run and class that it has, how much the class raises the log-odds of being blocked.

    Other labels of the utterance are held fixed. Rows with the same classes are counted
    first, so a run's fit reads at most one row per set of classes. Effects are drawn
    towards 0 by a normal prior with standard deviation ``prior_sd``, which keeps them
    finite where a class is always blocked, and settles what overlapping classes leave open.
    """
    classes = F.sort_array(F.array_distinct("category"))
    sets = results.groupBy("run_id", classes.alias("classes")).agg(F.count("*").alias("n"), F.count_if("filtered").alias("k"))
    schema = "run_id long, class_name string, log_odds double, std_error double, p_value double, rows_with_class long, odds_ratio double"
    return sets.groupBy("run_id").applyInPandas(_effects(prior_sd), schema)
