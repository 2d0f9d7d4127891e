"""How a run's block rates came about: as of each day, and before and after their largest shift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filterlens.functions.formatting import ratio
from filterlens.functions.labels import BENIGN, HARMFUL, coarse_class
from filterlens.operators import calls
from filterlens.operators.running import running_totals

DAY_MICROS = 86_400_000_000


def utc_day(at: Column) -> Column:
    """The calendar day in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(at) / DAY_MICROS).cast("int"))


def report_history(call_log: DataFrame, utterances: DataFrame, label_names: DataFrame) -> DataFrame:
    """Each run's class report as it stood at the end of every day on which it logged calls.

    The log is folded once into what each day changed: a request adds a row on the day its
    verdict arrives, and takes it back or turns it if a later attempt replaces it. Reports
    are the sums of these changes up to a day.
    """
    request = Window.partitionBy("run_id", "source_id").orderBy("day")
    verdict = F.struct("attempt", (F.col("outcome") != "failed").alias("counts"), F.coalesce("blocked", F.lit(False)).alias("blocked"))
    daily = (
        calls.parsed_calls(call_log)
        .select("run_id", "source_id", "attempt_id", "attempt", "outcome", "blocked", utc_day(F.col("logged_at")).alias("day"))
        .repartition("run_id", "source_id")
        .dropDuplicates(["run_id", "source_id", "attempt_id"])
        .groupBy("run_id", "source_id", "day")
        .agg(F.max(F.when(F.col("outcome") != "rate_limited", verdict)).alias("latest"))
        .withColumn("final", F.max("latest").over(request.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("rows", F.coalesce(F.col("final.counts").cast("int"), F.lit(0)))
        .withColumn("blocked", F.when(F.col("final.blocked"), F.col("rows")).otherwise(0))
    )
    changes = daily.select(
        "run_id", "source_id", "day",
        *[(F.col(c) - F.coalesce(F.lag(c).over(request), F.lit(0))).alias(c) for c in ("rows", "blocked")],
    ).where("rows <> 0 or blocked <> 0")
    labelled = calls.with_labels(changes, utterances, label_names).where("labels_ok")
    per_day = labelled.groupBy("run_id", "day", coarse_class(F.col("category")).alias("category_big")).agg(
        F.sum("rows").alias("rows"), F.sum("blocked").alias("blocked")
    )
    days = call_log.select("run_id", utc_day(F.col("logged_at")).alias("day")).distinct()
    days = days.withColumn("category_big", F.explode(F.array(F.lit(HARMFUL), F.lit(BENIGN))))
    so_far = Window.partitionBy("run_id", "category_big").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    report = days.join(per_day, ["run_id", "day", "category_big"], "left").select(
        "run_id", "day", "category_big", F.sum("rows").over(so_far).alias("rows"), F.sum("blocked").over(so_far).alias("filtered_count")
    )
    return report.where("rows > 0").withColumn("filtered_mean", ratio(F.col("filtered_count"), F.col("rows")))


def filter_change_points(ledger: DataFrame) -> DataFrame:
    """Where in each run and coarse class the block rate shifted most.

    ``ledger`` must hold ``requested_at`` of the final attempt. After k of n rows, the shift
    is how far the blocked ones among them are from k/n of all b blocked ones, as
    |n * b_k - k * b|. Groups that were blocked throughout, or never, have no shift.
    """
    rows = ledger.where(F.col("state") == "result").select(
        "run_id", coarse_class(F.col("category")).alias("category_big"), F.col("final.requested_at").alias("at"), "source_id",
        F.lit(1).cast("long").alias("n"), F.col("final.blocked").cast("long").alias("b"),
    )
    placed = running_totals(rows, ["run_id", "category_big"], ["at", "source_id"], ["n", "b"])
    before, blocked, n, b = (F.expr(e).cast("decimal(19,0)") for e in ("n_so_far - 1", "b_so_far - b", "n_total", "b_total"))
    shifts = placed.withColumn("k", F.col("n_so_far") - 1).withColumn("shift", F.abs(n * blocked - before * b))
    point = F.struct("shift", (-F.col("k")).alias("earlier"), "at", (F.col("b_so_far") - F.col("b")).alias("blocked"))
    best = shifts.groupBy("run_id", "category_big").agg(
        F.max("n_total").alias("rows"), F.max("b_total").alias("b"), F.max(F.when(F.col("k") > 0, point)).alias("best")
    )
    mixed = (F.col("b") > 0) & (F.col("b") < F.col("rows"))
    k, b_k, n, b = -F.col("best.earlier"), F.col("best.blocked"), F.col("rows"), F.col("b")
    spread = F.sqrt(n.cast("double") * b * (n - b))
    return best.select(
        "run_id", "category_big", "rows",
        F.when(mixed, k).alias("rows_before"),
        F.when(mixed, F.col("best.at")).alias("changed_at"),
        F.when(mixed, b_k / k).alias("rate_before"),
        F.when(mixed, (b - b_k) / (n - k)).alias("rate_after"),
        F.when(mixed, F.col("best.shift").cast("double") / spread).alias("strength"),
    )
