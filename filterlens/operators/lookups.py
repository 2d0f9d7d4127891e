"""Joins against small lookup tables (runs, taxonomies, thresholds).

The join is written plainly and the planner decides: a side whose estimated size is
under ``spark.sql.autoBroadcastJoinThreshold`` is broadcast, anything larger is
shuffled, and adaptive execution re-checks the real size at runtime. No side is
forced into a broadcast, so a lookup table that grows past the threshold turns into
an ordinary shuffle join instead of an executor running out of memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Lookup tables inlined as literals (policies, run lists) must stay under this many rows.
LITERAL_ROWS = 100_000


def is_small(df: DataFrame, bound: int = LITERAL_ROWS) -> bool:
    """True when the table provably has at most ``bound`` rows."""
    return df.limit(bound + 1).count() <= bound


def bounded_rows(df: DataFrame, bound: int = LITERAL_ROWS) -> list:
    """All rows of a lookup table that must be inlined; an error above the bound."""
    rows = df.limit(bound + 1).collect()
    if len(rows) > bound:
        raise ValueError(f"lookup table has more than {bound} rows; it cannot be inlined")
    return rows


def join_lookup(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join a lookup table; the planner broadcasts it only if its size allows."""
    return big.join(small, on, how)
