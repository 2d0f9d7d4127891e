"""Reading the input tables with fixed schemas.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of part files). The
reader checks the file footer against the expected schema first, so a missing or
retyped column fails loudly, then reads with the explicit schema so that no job
depends on inference. Column pruning and filter pushdown still apply, because the
read is a plain Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from filterlens import schemas


class SchemaMismatch(ValueError):
    """A stored table lacks a column, or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_columns(found: T.StructType, expected: T.StructType, what: str) -> None:
    stored = {f.name: f.dataType for f in found.fields}
    for field in expected.fields:
        if field.name not in stored:
            raise SchemaMismatch(f"{what}: missing column {field.name!r}")
        if stored[field.name] != field.dataType and not _compatible(stored[field.name], field.dataType):
            raise SchemaMismatch(
                f"{what}: column {field.name!r} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )


def _compatible(stored: T.DataType, expected: T.DataType) -> bool:
    # Parquet may record timestamps without the local-time flag, and arrays with
    # another element nullability; both read fine under the expected type.
    if isinstance(expected, T.TimestampType):
        return isinstance(stored, (T.TimestampType, T.TimestampNTZType))
    if isinstance(expected, T.ArrayType) and isinstance(stored, T.ArrayType):
        return stored.elementType == expected.elementType
    return False


# Paths whose stored schema was already checked in this process.
_CHECKED: set[str] = set()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table under its fixed schema, failing on a missing column.

    The footer check runs once per path and process; the read itself always uses
    the explicit schema.
    """
    expected = schemas.TABLES[name]
    path = table_path(root, name)
    if path not in _CHECKED:
        check_columns(spark.read.parquet(path).schema, expected, path)
        _CHECKED.add(path)
    return spark.read.schema(expected).parquet(path)


class Tables:
    """The six input tables under one folder, each read once per instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def utterances(self) -> DataFrame:
        return self._read("utterances")

    @cached_property
    def call_log(self) -> DataFrame:
        return self._read("call_log")

    @cached_property
    def legacy_results(self) -> DataFrame:
        return self._read("legacy_results")

    @cached_property
    def runs(self) -> DataFrame:
        return self._read("runs")

    @cached_property
    def label_names(self) -> DataFrame:
        return self._read("label_names")

    @cached_property
    def policy_thresholds(self) -> DataFrame:
        return self._read("policy_thresholds")
