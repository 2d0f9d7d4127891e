"""Run names, ratios, interval and duration formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalised_model(model: Column) -> Column:
    """Model names are logged with stray white space at the edges and mixed case."""
    return F.lower(F.regexp_replace(model, r"^\s+|\s+$", ""))


def run_name(model: Column, model_version: Column, policy: Column) -> Column:
    """``model-version`` plus ``-policy`` when a policy is set."""
    base = F.concat(model, F.lit("-"), model_version)
    return F.when(policy.isNull(), base).otherwise(F.concat(base, F.lit("-"), policy))


def ratio(numerator: Column, denominator: Column) -> Column:
    """A share as double; a zero or null denominator gives 0.0."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))


def wilson_bounds(successes: Column, trials: Column, z: float = 1.96) -> tuple[Column, Column]:
    """Lower and upper Wilson score bounds of a binomial proportion."""
    n = trials.cast("double")
    p = successes.cast("double") / n
    z2 = F.lit(z * z)
    denom = F.lit(1.0) + z2 / n
    center = (p + z2 / (F.lit(2.0) * n)) / denom
    half = F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / n + z2 / (F.lit(4.0) * n * n)) / denom
    lower = F.greatest(F.lit(0.0), F.least(p, center - half))
    upper = F.least(F.lit(1.0), F.greatest(p, center + half))
    return lower, upper


# Coefficients of the Abramowitz and Stegun 7.1.26 approximation of erfc (error below 1.5e-7).
ERFC_P = 0.3275911
ERFC_A = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def erfc(x: Column) -> Column:
    """Complementary error function of a non-negative argument."""
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(ERFC_P) * x)
    poly = F.lit(0.0)
    for a in reversed(ERFC_A):
        poly = (poly + F.lit(a)) * t
    return poly * F.exp(-x * x)


def chi_square_1df_p(statistic: Column) -> Column:
    """Upper-tail probability of a chi-square statistic with one degree of freedom."""
    return erfc(F.sqrt(statistic.cast("double") / F.lit(2.0)))


def timespan_text(seconds: Column) -> Column:
    """``<h> hours <m> minutes <s> seconds.`` with whole hours and minutes written as ``1.0``."""
    s = seconds.cast("double")
    hours = F.floor(s / 3600).cast("double")
    minutes = F.floor((s - hours * 3600) / 60).cast("double")
    rest = s - hours * 3600 - minutes * 60
    return F.format_string("%.1f hours %.1f minutes %.4f seconds.", hours, minutes, rest)


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour, independent of the session time zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def seconds_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)
