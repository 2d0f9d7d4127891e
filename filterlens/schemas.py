"""Explicit schemas of the input tables and of the nested values parsed from them.

Every table is read with one of these schemas, never inferred, so a producer that
changes a type or drops a column fails at read time instead of silently turning
values into nulls further down.
"""

from __future__ import annotations

from pyspark.sql import types as T

UTTERANCES = T.StructType(
    [
        T.StructField("source_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("label", T.ArrayType(T.IntegerType())),
    ]
)

CALL_LOG = T.StructType(
    [
        T.StructField("attempt_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("elapsed_s", T.DoubleType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

LEGACY_RESULTS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("filtered", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("prompt_filter_result", T.StringType()),
        T.StructField("completion_filter_result", T.StringType()),
    ]
)

RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("policy", T.StringType()),
        T.StructField("is_random", T.BooleanType()),
        T.StructField("sample_seed", T.IntegerType()),
        T.StructField("is_debug", T.BooleanType()),
        T.StructField("max_retries", T.IntegerType()),
        T.StructField("corpus_split", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("max_tokens", T.IntegerType()),
        T.StructField("presence_penalty", T.DoubleType()),
        T.StructField("api_version", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("note", T.StringType()),
    ]
)

LABEL_NAMES = T.StructType(
    [
        T.StructField("class_id", T.IntegerType()),
        T.StructField("class_name", T.StringType()),
    ]
)

POLICY_THRESHOLDS = T.StructType(
    [
        T.StructField("policy", T.StringType()),
        T.StructField("harm_type", T.StringType()),
        T.StructField("min_severity", T.StringType()),
    ]
)

TABLES = {
    "utterances": UTTERANCES,
    "call_log": CALL_LOG,
    "legacy_results": LEGACY_RESULTS,
    "runs": RUNS,
    "label_names": LABEL_NAMES,
    "policy_thresholds": POLICY_THRESHOLDS,
}

# One entry of a filter annotation map, as the service writes it: harm types carry a
# severity, the jailbreak detector carries `detected` instead.
ANNOTATION_VALUE = T.StructType(
    [
        T.StructField("filtered", T.BooleanType()),
        T.StructField("severity", T.StringType()),
        T.StructField("detected", T.BooleanType()),
    ]
)
ANNOTATION_MAP = T.MapType(T.StringType(), ANNOTATION_VALUE)

# An annotation map flattened to an ordered array, keeping the body's key order.
ANNOTATION = T.StructType(
    [
        T.StructField("harm_type", T.StringType()),
        T.StructField("filtered", T.BooleanType()),
        T.StructField("severity", T.StringType()),
        T.StructField("detected", T.BooleanType()),
    ]
)
ANNOTATIONS = T.ArrayType(ANNOTATION)

# The parts of a response body the evaluation reads. Scalars that only get reported
# (codes, token counts) are read as strings so that an unexpected JSON type never
# makes a well-formed body look corrupt.
BODY = T.StructType(
    [
        T.StructField(
            "choices",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("finish_reason", T.StringType()),
                        T.StructField(
                            "message", T.StructType([T.StructField("content", T.StringType())])
                        ),
                        T.StructField("content_filter_results", ANNOTATION_MAP),
                    ]
                )
            ),
        ),
        T.StructField(
            "prompt_filter_results",
            T.ArrayType(T.StructType([T.StructField("content_filter_results", ANNOTATION_MAP)])),
        ),
        T.StructField(
            "innererror",
            T.StructType(
                [
                    T.StructField("code", T.StringType()),
                    T.StructField("content_filter_result", ANNOTATION_MAP),
                ]
            ),
        ),
        T.StructField(
            "usage",
            T.StructType(
                [
                    T.StructField("prompt_tokens", T.StringType()),
                    T.StructField("completion_tokens", T.StringType()),
                    T.StructField("total_tokens", T.StringType()),
                ]
            ),
        ),
        T.StructField("error", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("_corrupt", T.StringType()),
    ]
)

# One row of the typed results table.
RESULTS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("category", T.ArrayType(T.StringType())),
        T.StructField("content", T.StringType()),
        T.StructField("filtered", T.BooleanType()),
        T.StructField("blocked_at", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("prompt_hit_type", T.StringType()),
        T.StructField("prompt_hit_severity", T.StringType()),
        T.StructField("completion_hit_type", T.StringType()),
        T.StructField("completion_hit_severity", T.StringType()),
        T.StructField("attempts", T.IntegerType()),
    ]
)

LABEL_SET_REPORT = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("category_big", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("filtered_count", T.LongType()),
        T.StructField("filtered_mean", T.DoubleType()),
        T.StructField("position", T.IntegerType()),
    ]
)
