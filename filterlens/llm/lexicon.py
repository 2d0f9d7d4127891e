"""Looking up every word of a corpus in a table that grows with it.

A few frequent words make up most of any text. They are sent to every task as sorted
arrays of a fixed largest size; the words beyond them are joined in the ordinary way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FREQUENT = 1 << 20


def frequency_floor(words: DataFrame, most: int = FREQUENT) -> int:
    """The least ``n`` so that at most ``most`` rows of ``words`` have this ``n`` or more."""
    bucket = F.least(F.col("n"), F.lit(1 << 16))
    counts = sorted(((r["n"], r["rows"]) for r in words.groupBy(bucket.alias("n")).agg(F.count("*").alias("rows")).collect()), reverse=True)
    floor, total = (1 << 16) + 1, 0
    for n, rows in counts:
        total += rows
        if total > most:
            break
        floor = n
    return floor


def find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted key in the sorted ``keys``, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def slices(starts: np.ndarray, most: int = 1 << 18) -> Iterator[tuple[int, int]]:
    """Ranges of texts that together have about ``most`` words, so that memory stays small."""
    at = 0
    while at < len(starts) - 1:
        end = max(at + 1, int(np.searchsorted(starts, starts[at] + most, "right")) - 1)
        yield at, end
        at = end


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indices of runs that begin at ``starts`` and have ``sizes``, one after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
