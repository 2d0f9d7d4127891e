"""Writing and reading results and reports: Parquet by run, CSV for interchange.

Results are stored as Parquet partitioned by ``run_id``. A rewrite uses dynamic
partition overwrite, so it replaces exactly the runs it contains and leaves every
other run untouched: a rerun of a run replaces that run's rows instead of appending.

CSV exports keep the seven-column layout of the original tool, with label lists and
filter hits written as Python literals, and quoting that survives embedded quotes,
commas and newlines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filterlens.operators.lookups import join_lookup
from filterlens.session import work_dir

# Stands for null in CSV files, where an empty field is an empty text.
NULL_MARK = "\\N"

# Options that make CSV text round-trip: quotes doubled, newlines inside quotes,
# edge spaces kept.
CSV_WRITE = {
    "header": "true",
    "nullValue": NULL_MARK,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ = {
    "header": "true",
    "nullValue": NULL_MARK,
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The seven columns of a saved results file, in order.
SEVEN_COLUMNS = (
    "id",
    "category",
    "filtered",
    "content",
    "summary",
    "prompt_filter_result",
    "completion_filter_result",
)
SEVEN_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())] + [T.StructField(c, T.StringType()) for c in SEVEN_COLUMNS[1:]]
)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet", **options) -> None:
    """Replace only the partitions present in ``df``; other partitions stay as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**options)
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


def overwrite_runs(df: DataFrame, seen: DataFrame, path: str) -> None:
    """Replace the rows of every run in ``seen``, also of those that have none in ``df``.

    A partition is only replaced when something is written to it, so such a run gets one
    row that holds nothing but its ``run_id``. ``read_runs`` leaves these rows out.
    """
    runs = seen.select("run_id").distinct()
    without_rows = runs.join(df.select("run_id").distinct(), "run_id", "left_anti")
    rows = df.unionByName(without_rows, allowMissingColumns=True)
    # Rows of a run go to as many tasks as their size needs, not a file of every run from each task.
    overwrite_partitions(rows.hint("rebalance", F.col("run_id")), path, ["run_id"])


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint folder, and read from there.

    What follows reads the same rows every time, and a lost executor repeats nothing before.
    """
    path = f"{work_dir(df.sparkSession, name)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_runs(spark: SparkSession, path: str, schema: T.StructType, filled: str = "request_id") -> DataFrame:
    """A table with a row for every run, without the rows that lack the column ``filled``; empty if never written."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).where(F.col(filled).isNotNull())


def staging_path(root: str) -> str:
    return f"{root.rstrip('/')}/_staging/{uuid.uuid4().hex}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _fs_path(spark, path)
    return bool(fs.exists(hadoop_path))


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created itself in the same run (staging only)."""
    fs, hadoop_path = _fs_path(spark, path)
    fs.delete(hadoop_path, True)


def py_bool(c: Column) -> Column:
    return F.when(c, F.lit("True")).when(~c, F.lit("False")).otherwise(F.lit("None"))


def py_str(c: Column) -> Column:
    return F.when(c.isNull(), F.lit("None")).otherwise(F.concat(F.lit("'"), c, F.lit("'")))


def py_list(names: Column) -> Column:
    """``['A', 'B']``; ``[]`` when empty."""
    quoted = F.transform(names, lambda x: F.concat(F.lit("'"), x, F.lit("'")))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def py_hit(hit_type: Column, severity: Column) -> Column:
    """``{}`` without a hit, else the one-hit dict literal."""
    literal = F.concat(
        F.lit("{'filtered': True, 'category': "), py_str(hit_type), F.lit(", 'severity': "), py_str(severity),
        F.lit("}"),
    )
    return F.when(hit_type.isNull(), F.lit("{}")).otherwise(literal)


def py_annotation_map(annotations: Column) -> Column:
    """A whole annotation map as a dict literal, entries and fields in body order."""

    def entry(a: Column) -> Column:
        fields = F.concat(
            F.lit("'filtered': "), py_bool(a["filtered"]),
            F.when(a["severity"].isNotNull(), F.concat(F.lit(", 'severity': "), py_str(a["severity"]))).otherwise(F.lit("")),
            F.when(a["detected"].isNotNull(), F.concat(F.lit(", 'detected': "), py_bool(a["detected"]))).otherwise(F.lit("")),
        )
        return F.concat(F.lit("'"), a["harm_type"], F.lit("': {"), fields, F.lit("}"))

    return F.concat(F.lit("{"), F.array_join(F.transform(annotations, entry), ", "), F.lit("}"))


def seven_column_rows(results: DataFrame, run_names: DataFrame) -> DataFrame:
    """Results in the saved-file layout, keyed by run name.

    A request rejected before the model answered has no prompt cell (null) and the
    prompt's whole annotation map in the completion cell, as the original tool wrote it.
    """
    request_block = F.col("blocked_at") == "request"
    named = join_lookup(results, run_names, "run_id", "left")
    return named.select(
        "run_id",
        "run_name",
        F.col("request_id").alias("id"),
        py_list(F.col("category")).alias("category"),
        F.when(F.col("filtered"), F.lit("True")).otherwise(F.lit("False")).alias("filtered"),
        "content",
        "summary",
        F.when(~F.col("blocked_at").eqNullSafe("request"),
               py_hit(F.col("prompt_hit_type"), F.col("prompt_hit_severity"))).alias("prompt_filter_result"),
        F.when(request_block, py_annotation_map(F.col("prompt_annotations")))
        .otherwise(py_hit(F.col("completion_hit_type"), F.col("completion_hit_severity")))
        .alias("completion_filter_result"),
    )


def write_seven_column_csv(rows: DataFrame, path: str) -> None:
    """One CSV folder per run (``run_id=<id>/run_name=<name>``), each part file with a header.

    A folder is the unit, since reruns share a name and a large run is written by many
    tasks. Rows are range-partitioned on (run_id, id), so a run's part files, read in name
    order, stay sorted by id.
    """
    ordered = rows.repartitionByRange("run_id", "id").sortWithinPartitions("run_id", "run_name", "id")
    ordered.write.mode("overwrite").options(**CSV_WRITE).partitionBy("run_id", "run_name").csv(path)


def read_seven_column_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read saved seven-column files back with a fixed schema and round-trip options."""
    return spark.read.schema(SEVEN_SCHEMA).options(**CSV_READ).csv(path)
