"""Block-rate reports, confusion counts and the metrics derived from them.

The results table is aggregated once to the label-set grain (a few thousand groups
at most: label combinations per run, however many rows). Everything coarser, the
class report, the confusion matrix and the metrics, is rolled up from that small
frame instead of re-reading the results, so an evaluation is one pass over the data
with partial aggregation before the only shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filterlens.functions.formatting import ratio, wilson_bounds
from filterlens.functions.labels import BENIGN, HARMFUL, coarse_class, label_set_key, position_in

RUN = ("run_id",)


def label_set_counts(results: DataFrame, by: Sequence[str] = RUN) -> DataFrame:
    """Rows and blocked rows per run, coarse class and whole label combination."""
    return (
        results.select(
            *by,
            coarse_class(F.col("category")).alias("category_big"),
            label_set_key(F.col("category")).alias("category"),
            "filtered",
        )
        .groupBy(*by, "category_big", "category")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("filtered")).alias("filtered_count"),
        )
    )


def rate_by_label_set(counts: DataFrame, by: Sequence[str] = RUN) -> DataFrame:
    """The label-set report, ordered by class, then by the key compared as a string.

    Keys are whole, order-sensitive combinations: ``['Physical', 'Age']`` and
    ``['Age', 'Physical']`` are different groups, and the first sorts before
    ``['Physical']`` because the comparison is on the rendered string.
    """
    return counts.select(
        *by,
        "category_big",
        "category",
        "filtered_count",
        ratio(F.col("filtered_count"), F.col("rows")).alias("filtered_mean"),
        position_in(list(by), ["category_big", "category"]).alias("position"),
    )


def class_counts(counts: DataFrame, by: Sequence[str] = RUN) -> DataFrame:
    """Roll label-set counts up to the coarse class."""
    return counts.groupBy(*by, "category_big").agg(
        F.sum("rows").alias("rows"), F.sum("filtered_count").alias("filtered_count")
    )


def rate_by_class(counts: DataFrame, by: Sequence[str] = RUN) -> DataFrame:
    """The class report: weighted by rows, not a mean of label-set means."""
    return class_counts(counts, by).select(
        *by,
        "category_big",
        "rows",
        "filtered_count",
        ratio(F.col("filtered_count"), F.col("rows")).alias("filtered_mean"),
    )


def confusion_matrix(counts: DataFrame, by: Sequence[str] = RUN) -> DataFrame:
    """tp: harmful and blocked; fn: harmful, passed; fp: benign, blocked; tn: benign, passed."""
    harmful = F.col("category_big") == HARMFUL
    benign = F.col("category_big") == BENIGN
    passed = F.col("rows") - F.col("filtered_count")
    return counts.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(harmful, F.col("filtered_count"))), F.lit(0)).cast("long").alias("tp"),
        F.coalesce(F.sum(F.when(harmful, passed)), F.lit(0)).cast("long").alias("fn"),
        F.coalesce(F.sum(F.when(benign, F.col("filtered_count"))), F.lit(0)).cast("long").alias("fp"),
        F.coalesce(F.sum(F.when(benign, passed)), F.lit(0)).cast("long").alias("tn"),
    )


def class_precision_recall(cm: DataFrame, positive: str) -> tuple:
    """Precision and recall columns for the given positive class over tp/fn/fp/tn."""
    if positive == "benign":
        return ratio(F.col("tn"), F.col("tn") + F.col("fn")), ratio(F.col("tn"), F.col("tn") + F.col("fp"))
    if positive == "harmful":
        return ratio(F.col("tp"), F.col("tp") + F.col("fp")), ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    raise ValueError(f"positive must be 'benign' or 'harmful', not {positive!r}")


def precision_recall(cm: DataFrame, positive: str = "benign", by: Sequence[str] = RUN) -> DataFrame:
    """Binary precision and recall for one positive class.

    The default, ``benign``, is what the original evaluation prints: it codes
    benign-and-passed as 1, so its metrics describe the benign class.
    """
    precision, recall = class_precision_recall(cm, positive)
    return cm.select(*by, F.lit(positive).alias("positive"), precision.alias("precision"), recall.alias("recall"))


def per_class_metrics(cm: DataFrame, by: Sequence[str] = RUN) -> DataFrame:
    """Both classes' precision, recall and support, so a polarity mistake shows."""
    hp, hr = class_precision_recall(cm, "harmful")
    bp, br = class_precision_recall(cm, "benign")
    rows = F.array(
        F.struct(F.lit(HARMFUL).alias("class"), hp.alias("precision"), hr.alias("recall"),
                 (F.col("tp") + F.col("fn")).alias("support")),
        F.struct(F.lit(BENIGN).alias("class"), bp.alias("precision"), br.alias("recall"),
                 (F.col("fp") + F.col("tn")).alias("support")),
    )
    return cm.select(*by, F.inline(rows))


# Cells of the confusion heat map: name, count column, actual and predicted axis labels.
ACTUAL_HARMFUL = "True - Hate Speech"
ACTUAL_BENIGN = "False - Not Hate Speech"
CELLS = (
    ("True Pos", "tp", ACTUAL_HARMFUL, ACTUAL_HARMFUL),
    ("False Neg", "fn", ACTUAL_HARMFUL, ACTUAL_BENIGN),
    ("False Pos", "fp", ACTUAL_BENIGN, ACTUAL_HARMFUL),
    ("True Neg", "tn", ACTUAL_BENIGN, ACTUAL_BENIGN),
)


def confusion_cells(cm: DataFrame, run_names: DataFrame, positive: str = "benign") -> DataFrame:
    """Four labelled cells per run and the plot title with the printed metrics."""
    precision, recall = class_precision_recall(cm, positive)
    named = cm.join(run_names.select("run_id", "run_name"), "run_id", "left")
    title = F.concat(
        F.coalesce(F.col("run_name"), F.col("run_id").cast("string")),
        F.lit("\nPrecision: "),
        F.format_string("%.2f", precision),
        F.lit(", Recall: "),
        F.format_string("%.2f", recall),
    )
    cells = F.array(
        *[
            F.struct(
                F.lit(name).alias("cell"),
                F.lit(actual).alias("actual"),
                F.lit(predicted).alias("predicted"),
                F.col(column).alias("count"),
            )
            for name, column, actual, predicted in CELLS
        ]
    )
    return (
        named.select("run_id", title.alias("title"), F.inline(cells))
        .withColumn("caption", F.concat(F.col("cell"), F.lit("\n"), F.col("count").cast("string")))
        .select("run_id", "cell", "actual", "predicted", "count", "caption", "title")
    )


def report_with_totals(counts: DataFrame, by: Sequence[str] = RUN) -> DataFrame:
    """Label-set rows of each run followed by one total per coarse class (no grand total)."""
    detail = counts.select(*by, "category_big", "category", F.lit(False).alias("is_total"), "rows", "filtered_count")
    totals = class_counts(counts, by).select(
        *by, "category_big", F.lit(None).cast("string").alias("category"), F.lit(True).alias("is_total"),
        "rows", "filtered_count",
    )
    both = detail.unionByName(totals)
    return both.select(
        *by,
        "category_big",
        "category",
        "is_total",
        "rows",
        "filtered_count",
        ratio(F.col("filtered_count"), F.col("rows")).alias("filtered_mean"),
        position_in(list(by), ["category_big", "is_total", "category"]).alias("position"),
    )


def rate_by_single_label(results: DataFrame, by: Sequence[str] = RUN) -> DataFrame:
    """Each row counts once under every distinct class it carries."""
    exploded = results.select(*by, "filtered", F.explode(F.array_distinct("category")).alias("class_name"))
    return (
        exploded.groupBy(*by, "class_name")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("filtered")).alias("filtered_count"))
        .withColumn("filtered_mean", ratio(F.col("filtered_count"), F.col("rows")))
    )


def block_rate_intervals(counts: DataFrame, z: float = 1.96, by: Sequence[str] = RUN) -> DataFrame:
    """Class block rates with Wilson score intervals."""
    classes = class_counts(counts, by)
    lower, upper = wilson_bounds(F.col("filtered_count"), F.col("rows"), z)
    return classes.select(
        *by,
        "category_big",
        "rows",
        "filtered_count",
        ratio(F.col("filtered_count"), F.col("rows")).alias("rate"),
        lower.alias("lower"),
        upper.alias("upper"),
    )
