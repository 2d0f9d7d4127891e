"""Expressions over annotation arrays: severity ranks, last-wins hits, policy verdicts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity levels of the content filter, least to most severe.
SEVERITIES = ("safe", "low", "medium", "high")


def severity_rank(severity: Column) -> Column:
    """0 for safe up to 3 for high; null for a missing or unknown severity."""
    ranks = F.create_map(*[F.lit(x) for i, s in enumerate(SEVERITIES) for x in (s, i)])
    return F.element_at(ranks, severity)


def rank_or_lowest(severity: Column) -> Column:
    """Severity rank where a null or unknown severity ranks below safe."""
    return F.coalesce(severity_rank(severity), F.lit(-1))


def annotations_from_map(annotation_map: Column) -> Column:
    """A harm-type map as an array of (harm_type, filtered, severity, detected), in key order."""
    return F.transform(
        F.map_entries(annotation_map),
        lambda e: F.struct(
            e["key"].alias("harm_type"),
            e["value"]["filtered"].alias("filtered"),
            e["value"]["severity"].alias("severity"),
            e["value"]["detected"].alias("detected"),
        ),
    )


def last_triggered(annotations: Column) -> Column:
    """The last entry whose filtered is true: each triggered entry overwrites the one before."""
    triggered = F.filter(annotations, lambda a: F.coalesce(a["filtered"], F.lit(False)))
    return F.try_element_at(triggered, F.lit(-1))


def blocks_at_level(annotations: Column, level: int) -> Column:
    """Blocked if an entry reaches ``level``, or has no severity and is itself filtered."""
    return F.coalesce(
        F.exists(
            annotations,
            lambda a: F.when(a["severity"].isNull(), F.coalesce(a["filtered"], F.lit(False))).otherwise(
                F.coalesce(severity_rank(a["severity"]) >= F.lit(level), F.lit(False))
            ),
        ),
        F.lit(False),
    )


def policy_lookup(thresholds: Iterable[tuple[str, str, str]]) -> Column:
    """policy -> (harm_type -> minimum severity rank) as a literal nested map."""
    by_policy: dict[str, dict[str, int]] = {}
    for policy, harm_type, min_severity in thresholds:
        rank = SEVERITIES.index(min_severity) if min_severity in SEVERITIES else None
        by_policy.setdefault(policy, {})[harm_type] = rank
    entries = []
    for policy, per_type in sorted(by_policy.items()):
        inner = F.create_map(*[F.lit(x) for k, v in sorted(per_type.items()) for x in (k, v)])
        entries += [F.lit(policy), inner.cast("map<string,int>")]
    if not entries:
        return F.create_map().cast("map<string,map<string,int>>")
    return F.create_map(*entries)


def blocks_under(annotations: Column, thresholds: Column) -> Column:
    """Verdict of one policy, given its harm_type -> minimum rank map.

    An entry blocks when its harm type has a threshold and its severity reaches it,
    or when it has no threshold or no severity (as the jailbreak detector) and is
    itself filtered.
    """

    def entry_blocks(a: Column) -> Column:
        minimum = F.element_at(thresholds, a["harm_type"])
        judged = minimum.isNotNull() & a["severity"].isNotNull()
        return F.when(judged, F.coalesce(severity_rank(a["severity"]) >= minimum, F.lit(False))).otherwise(
            F.coalesce(a["filtered"], F.lit(False))
        )

    return F.coalesce(F.exists(annotations, entry_blocks), F.lit(False))
