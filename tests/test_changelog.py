"""The append-only change log: latest value per key, selected columns, grouped folders."""

from __future__ import annotations

import os

from filterlens.streaming import changelog


def test_latest_takes_newest_batch_per_key_and_reads_only_asked_groups(spark, scratch):
    path = os.path.join(scratch, "log")
    schema = "run_id long, source_id long, filtered boolean, note string"
    first = spark.createDataFrame([(1, 1, False, "a"), (1, 2, True, "b"), (2, 1, False, "c")], schema)
    second = spark.createDataFrame([(1, 1, True, "d"), (2, 1, None, None)], schema)
    changelog.append_batch(first, path, 0, group="run_id")
    changelog.append_batch(second, path, 1, group="run_id")
    # A retried batch rewrites its own folders instead of adding rows.
    changelog.append_batch(second, path, 1, group="run_id")

    keys = ("run_id", "source_id")
    full = changelog.latest(spark, path, keys)
    assert sorted(full.columns) == ["filtered", "note", "run_id", "source_id"]
    assert sorted(map(tuple, full.collect())) == [(1, 1, True, "d"), (1, 2, True, "b"), (2, 1, None, None)]

    narrow = changelog.latest(spark, path, keys, columns=("filtered",), groups=[1])
    assert narrow.columns == ["run_id", "source_id", "filtered"]
    assert sorted(map(tuple, narrow.collect())) == [(1, 1, True), (1, 2, True)]

    assert changelog.latest(spark, path, keys, columns=("filtered",), groups=[99]).count() == 0


def test_ranges_hold_all_values_and_part_at_the_widest_gaps():
    assert changelog.spans([]) == []
    assert changelog.spans([5]) == [(5, 5)]
    assert changelog.spans([31, 1, 2, 4, 30, 90], most=3) == [(1, 4), (30, 31), (90, 90)]
