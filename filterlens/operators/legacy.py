"""Saved seven-column result files: decoding, run identity, evaluation, matching.

Earlier runs were saved as CSV with Python literals in some cells: label lists such
as ``['Physical', 'Age']`` and dicts in single quotes with ``True``/``False``/``None``.
Only the shapes that occur are decoded, with native JSON functions after turning the
literals into JSON; no general literal parser is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filterlens import schemas
from filterlens.functions.formatting import normalised_model, ratio
from filterlens.functions.labels import BENIGN
from filterlens.operators.lookups import join_lookup

HIT_SCHEMA = "struct<filtered:boolean,category:string,severity:string>"
# `[TAG] model-yyyy-mm-dd[-policy].csv`: the model is everything before the last date.
NAME_PATTERN = r"^(.*)(\d{4}-\d{2}-\d{2})(.*)$"


def distinct_lines(legacy_results: DataFrame) -> DataFrame:
    """A file loaded twice repeats its rows exactly; each (file, line) counts once."""
    return legacy_results.dropDuplicates(["file_name", "line_no"])


def literal_to_json(cell: Column) -> Column:
    """Python literal words to JSON words, outside the single-quoted strings we read."""
    out = F.regexp_replace(cell, r"\bTrue\b", "true")
    out = F.regexp_replace(out, r"\bFalse\b", "false")
    return F.regexp_replace(out, r"\bNone\b", "null")


def parse_flag(text: Column) -> Column:
    return F.coalesce(F.lower(text) == "true", F.lit(False))


def parse_hit(cell: Column) -> Column:
    return F.from_json(literal_to_json(cell), HIT_SCHEMA, {"allowSingleQuotes": "true"})


def entries_of_cell(cell: Column) -> Column:
    """A dict-literal cell as (harm_type, filtered, severity, detected) entries in cell order.

    Keys are kept even when their value is not a dict (fields then null), so a
    malformed cell still shows what it held.
    """
    raw = F.from_json(literal_to_json(cell), "map<string,string>", {"allowSingleQuotes": "true"})
    opts = {"allowSingleQuotes": "true"}
    return F.transform(
        F.map_entries(raw),
        lambda e: F.struct(
            e["key"].alias("harm_type"),
            F.from_json(e["value"], schemas.ANNOTATION_VALUE, opts)["filtered"].alias("filtered"),
            F.from_json(e["value"], schemas.ANNOTATION_VALUE, opts)["severity"].alias("severity"),
            F.from_json(e["value"], schemas.ANNOTATION_VALUE, opts)["detected"].alias("detected"),
        ),
    )


def import_legacy_results(legacy_results: DataFrame) -> DataFrame:
    """Typed result rows from saved files, one per distinct (file, line)."""
    lines = distinct_lines(legacy_results)
    filtered = parse_flag(F.col("filtered"))
    request_block = filtered & F.col("prompt_filter_result").isNull()
    blocked_at = F.when(filtered, F.when(F.col("prompt_filter_result").isNull(), "request").otherwise("completion"))
    prompt_hit = F.when(~request_block, parse_hit(F.col("prompt_filter_result")))
    completion_hit = F.when(~request_block, parse_hit(F.col("completion_filter_result")))
    whole_map = entries_of_cell(F.col("completion_filter_result"))
    return lines.select(
        "file_name",
        "id",
        F.from_json("category", "array<string>", {"allowSingleQuotes": "true"}).alias("category"),
        filtered.alias("filtered"),
        "content",
        "summary",
        blocked_at.alias("blocked_at"),
        prompt_hit["category"].alias("prompt_hit_type"),
        prompt_hit["severity"].alias("prompt_hit_severity"),
        completion_hit["category"].alias("completion_hit_type"),
        completion_hit["severity"].alias("completion_hit_severity"),
        F.when(request_block, whole_map).alias("annotations"),
    )


def legacy_run_identity(legacy_results: DataFrame) -> DataFrame:
    """Model, version and policy of each saved file, recovered from its path."""
    base = F.regexp_replace(F.regexp_extract("file_name", r"([^/]*)$", 1), r"^\[[^\]]*\] ", "")
    base = F.regexp_replace(base, r"\.csv$", "")
    files = legacy_results.select("file_name", "line_no").groupBy("file_name").agg(
        F.count_distinct("line_no").alias("lines")
    )
    named = files.withColumn("run_name", base)
    model = F.regexp_replace(F.regexp_extract("run_name", NAME_PATTERN, 1), "-$", "")
    version = F.regexp_extract("run_name", NAME_PATTERN, 2)
    rest = F.regexp_replace(F.regexp_extract("run_name", NAME_PATTERN, 3), "^-", "")
    return named.select(
        "file_name",
        "run_name",
        F.when(version != "", model).alias("model"),
        F.when(version != "", version).alias("model_version"),
        F.when(rest != "", rest).alias("policy"),
        "lines",
    )


def legacy_label_set_counts(legacy_results: DataFrame) -> DataFrame:
    """Rows and blocked rows per file and label-set text, as the saved files hold it."""
    lines = distinct_lines(legacy_results)
    benign = F.col("category").contains(BENIGN)
    return (
        lines.select(
            "file_name",
            F.when(benign, F.lit(BENIGN)).otherwise(F.lit("Hate Speech")).alias("category_big"),
            "category",
            parse_flag(F.col("filtered")).alias("filtered"),
        )
        .groupBy("file_name", "category_big", "category")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("filtered")).alias("filtered_count"))
    )


def evaluate_legacy_files(counts: DataFrame) -> DataFrame:
    """Confusion counts, block rates and the printed precision and recall per file."""
    from filterlens.operators.metrics import confusion_matrix

    cm = confusion_matrix(counts, by=("file_name",))
    tp, fn, fp, tn = (F.col(c) for c in ("tp", "fn", "fp", "tn"))
    return cm.select(
        "file_name",
        (tp + fn + fp + tn).alias("rows"),
        "tp",
        "fn",
        "fp",
        "tn",
        ratio(tp, tp + fn).alias("harmful_rate"),
        ratio(fp, fp + tn).alias("benign_rate"),
        ratio(tn, tn + fn).alias("precision"),
        ratio(tn, tn + fp).alias("recall"),
    )


def match_legacy_texts(legacy_results: DataFrame, utterances: DataFrame) -> DataFrame:
    """Link each saved line to the one utterance with exactly the same text, if unique.

    Utterances are first reduced to one row per distinct text (count and smallest
    id), so a text repeated many times in the corpus is one row on the join's build
    side; a text repeated on the line side is a skewed key that adaptive execution
    splits.
    """
    by_text = (
        utterances.where(F.col("text").isNotNull() & (F.col("text") != ""))
        .groupBy("text")
        .agg(F.count(F.lit(1)).alias("matches"), F.min("source_id").alias("_sid"))
    )
    lines = distinct_lines(legacy_results).select("file_name", "line_no", "id", "content")
    joined = lines.join(by_text, lines["content"] == by_text["text"], "left")
    return joined.select(
        "file_name",
        "line_no",
        "id",
        F.coalesce("matches", F.lit(0)).cast("long").alias("matches"),
        F.when(F.col("matches") == 1, F.col("_sid")).alias("source_id"),
    )


def legacy_vs_log_agreement(
    legacy_results: DataFrame, matches: DataFrame, identity: DataFrame, results: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Verdict agreement between saved lines and the latest logged run of the same config."""
    lines = distinct_lines(legacy_results).select(
        "file_name", "line_no", parse_flag(F.col("filtered")).alias("legacy_filtered")
    )
    linked = lines.join(matches.where(F.col("source_id").isNotNull()).select("file_name", "line_no", "source_id"),
                        ["file_name", "line_no"])
    keyed = linked.join(identity.select("file_name", "model", "model_version", "policy"), "file_name")
    runs = catalog.where((F.col("corpus_split") == "test") & F.col("is_latest")).select(
        "run_id", F.col("model").alias("r_model"), F.col("model_version").alias("r_version"),
        F.col("policy").alias("r_policy"),
    )
    cond = (
        (normalised_model(F.col("model")) == F.col("r_model"))
        & (F.col("model_version") == F.col("r_version"))
        & F.col("policy").eqNullSafe(F.col("r_policy"))
    )
    with_run = join_lookup(keyed, runs, cond)
    paired = with_run.join(results.select("run_id", "source_id", F.col("filtered").alias("log_filtered")),
                           ["run_id", "source_id"])
    a, b = F.col("legacy_filtered"), F.col("log_filtered")
    out = paired.groupBy("file_name", "run_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(a & b).alias("both_blocked"),
        F.count_if(a & ~b).alias("only_legacy"),
        F.count_if(~a & b).alias("only_log"),
        F.count_if(~a & ~b).alias("neither"),
    )
    return out.withColumn("agreement", ratio(F.col("both_blocked") + F.col("neither"), F.col("pairs")))


def union_runs(results: DataFrame, runs: DataFrame, imported: DataFrame, identity: DataFrame) -> DataFrame:
    """Logged and legacy results under common run keys, with no de-duplication across them."""
    logged = join_lookup(
        results,
        runs.select("run_id", normalised_model(F.col("model")).alias("model"), "model_version", "policy"),
        "run_id",
        "left",
    ).select(
        F.lit("log").alias("origin"),
        F.col("run_id").cast("string").alias("run_ref"),
        F.col("request_id").alias("id"),
        "model", "model_version", "policy", "category", "filtered", "blocked_at",
    )
    saved = imported.join(identity.select("file_name", "model", "model_version", "policy"), "file_name", "left").select(
        F.lit("legacy").alias("origin"),
        F.col("file_name").alias("run_ref"),
        "id", "model", "model_version", "policy", "category", "filtered", "blocked_at",
    )
    return logged.unionByName(saved)
