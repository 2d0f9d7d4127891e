"""From the raw call log to typed attempts, request states, results and failures.

The call log holds one row per model call attempt, with the raw JSON response body.
A repeated delivery repeats a row exactly, so attempts are de-duplicated on
``attempt_id``. Every body is parsed once, on the map side, into the few fields the
evaluation reads; the body itself never crosses a shuffle.

A request is ``(run_id, source_id)``. Its attempts meet in one hash shuffle on the
utterance (fine-grained, so a run holding a tenth of the log does not skew it), where
duplicates are dropped, the request's state is aggregated and the corpus is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filterlens import schemas
from filterlens.functions.labels import Taxonomy, decode_with_join
from filterlens.functions.verdicts import annotations_from_map, last_triggered
from filterlens.operators.lookups import join_lookup

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
}

ATTEMPT_COLUMNS = [
    "attempt_id",
    "run_id",
    "request_id",
    "source_id",
    "attempt",
    "outcome",
    "finish_reason",
    "blocked",
    "blocked_at",
    "summary",
    "elapsed_s",
]


def dedup_call_log(call_log: DataFrame) -> DataFrame:
    """One row per attempt: repeated deliveries are exact copies, so any copy will do."""
    return call_log.dropDuplicates(["attempt_id"])


def parse_body(body: Column) -> Column:
    return F.from_json(body, schemas.BODY, JSON_OPTIONS)


def parsed_calls(call_log: DataFrame) -> DataFrame:
    """Call-log rows with the body parsed into outcome, verdict, summary and annotations.

    Narrow: no shuffle, one JSON parse per row. Keeps every input row (duplicates
    included) so callers decide where de-duplication happens.

    outcome is ``rate_limited`` (by status), ``answered`` (status ok, a JSON body with
    a non-empty ``choices``), ``rejected`` (status rejected, a JSON body with an
    object at ``innererror.content_filter_result``) or ``failed`` (anything else).
    """
    parsed = parse_body(F.col("body"))
    df = call_log.withColumn("_p", parsed)
    p = F.col("_p")
    # A field of another type than expected also counts as corrupt; the body is then
    # parsed once more, without types, to tell this from text that isn't JSON.
    well_formed = p["_corrupt"].isNull() | F.try_parse_json("body").isNotNull()
    # The parser stops after the first value. Put in brackets, the whole text must be that
    # value; a text that closes and opens brackets itself must also fit into braces.
    one_value = F.json_array_length(F.concat(F.lit("["), "body", F.lit("]"))) == 1
    in_braces = F.json_object_keys(F.concat(F.lit('{"body":'), "body", F.lit("}"))).isNotNull()
    # The plain checks come first: they settle almost every body, and the patterns read it all.
    closed = (F.endswith("body", F.lit("}")) | F.col("body").rlike(r"\}\s*$")) & (in_braces | ~F.col("body").rlike(r"\]\s*\["))
    # A column of its own, so that it is computed once for all that follows.
    df = df.withColumn("_valid", p.isNotNull() & F.coalesce(one_value & closed, F.lit(False)) & well_formed)
    valid = F.col("_valid")
    first_choice = F.get(p["choices"], 0)
    status = F.col("status")
    outcome = (
        F.when(status == "rate_limited", F.lit("rate_limited"))
        .when((status == "ok") & valid & (F.size(p["choices"]) > 0), F.lit("answered"))
        .when(
            (status == "rejected") & valid & p["innererror"]["content_filter_result"].isNotNull(),
            F.lit("rejected"),
        )
        .otherwise(F.lit("failed"))
    )
    df = df.withColumn("outcome", outcome)
    answered = F.col("outcome") == "answered"
    rejected = F.col("outcome") == "rejected"
    finish_reason = F.when(answered, first_choice["finish_reason"])
    blocked = (
        F.when(answered, F.coalesce(first_choice["finish_reason"] == "content_filter", F.lit(False)))
        .when(rejected, F.lit(True))
    )
    blocked_at = (
        F.when(answered & blocked, F.lit("completion")).when(rejected, F.lit("request"))
    )
    prompt_map = F.when(answered, F.get(p["prompt_filter_results"], 0)["content_filter_results"]).when(
        rejected, p["innererror"]["content_filter_result"]
    )
    completion_map = F.when(answered, first_choice["content_filter_results"])
    error_code = F.when(
        valid, F.coalesce(F.get_json_object(p["error"], "$.code"), p["code"])
    )
    return df.select(
        *[c for c in call_log.columns if c != "body"],
        "outcome",
        finish_reason.alias("finish_reason"),
        blocked.alias("blocked"),
        blocked_at.alias("blocked_at"),
        F.when(answered, first_choice["message"]["content"]).alias("summary"),
        annotations_from_map(prompt_map).alias("prompt_annotations"),
        annotations_from_map(completion_map).alias("completion_annotations"),
        error_code.alias("error_code"),
        F.when(answered, p["usage"]).alias("usage"),
    )


def parse_attempts(call_log: DataFrame) -> DataFrame:
    """One row per distinct attempt with its parsed outcome, verdict and summary."""
    return dedup_call_log(parsed_calls(call_log)).select(*ATTEMPT_COLUMNS)


# Calls that a task folds at once; with their annotations they take some 2.5 KB each.
CALLS_PER_TASK = 50_000
VERDICT_FIELDS = ("attempt", "outcome", "blocked", "blocked_at", "finish_reason")
DETAIL_FIELDS = ("summary", "prompt_annotations", "completion_annotations")


def request_aggregates(detail: bool = True, extra: tuple[str, ...] = ()) -> list:
    """Aggregates that fold a request's distinct attempts into its state.

    The final attempt is the highest-numbered attempt that is not rate limited; its
    parsed fields sit in the ``final`` struct (null when every attempt was rate
    limited). ``last_*`` columns describe the highest-numbered attempt of any kind.

    Without ``detail`` the struct holds only the verdict fields: reports that count
    verdicts then shuffle a few bytes per attempt instead of summary texts and
    annotation lists (the optimizer cannot prune fields out of a ``max_by`` struct).
    ``extra`` names further columns of the final attempt to keep in it.
    """
    settled = F.col("outcome") != "rate_limited"
    final = F.struct(*VERDICT_FIELDS, *(DETAIL_FIELDS if detail else ()), *extra)
    return [
        F.max("request_id").alias("request_id"),
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max("attempt").alias("last_attempt"),
        F.max_by("outcome", "attempt").alias("last_outcome"),
        F.max_by("http_status", "attempt").alias("last_http_status"),
        F.max_by(F.when(settled, final), F.when(settled, F.col("attempt"))).alias("final"),
        F.count_if(F.col("status") == "rate_limited").alias("rate_limited_attempts"),
        F.count_if(F.col("status") != "rate_limited").alias("other_attempts"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
        F.max("logged_at").alias("last_logged_at"),
        F.sum("elapsed_s").alias("total_elapsed_s"),
    ]


def request_states(call_log: DataFrame, detail: bool = True, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per request with its attempt history and its final attempt.

    Attempts are hash-partitioned on the utterance once; de-duplication and the
    aggregation then both run inside that partitioning, so the log crosses one
    shuffle, and only parsed fields (never raw bodies) cross it. ``detail`` keeps the
    final attempt's summary and annotations (see :func:`request_aggregates`). A larger
    log is dealt over more tasks, so the memory of a task doesn't grow with it.
    """
    return folded(parsed_calls(call_log), call_log.count(), detail, extra)


def folded(parsed: DataFrame, calls: int, detail: bool = True, extra: tuple[str, ...] = ()) -> DataFrame:
    """The states of all requests in ``parsed``, some ``calls`` rows of parsed attempts."""
    tasks = calls // CALLS_PER_TASK
    dealt = (max(tasks, parsed.sparkSession.sparkContext.defaultParallelism),) if tasks > 1 else ()
    if not detail:
        parsed = parsed.drop(*DETAIL_FIELDS)
    return (
        parsed.repartition(*dealt, "source_id")
        .dropDuplicates(["run_id", "source_id", "attempt_id"])
        .groupBy("run_id", "source_id")
        .agg(*request_aggregates(detail, extra))
    )


def with_labels(states: DataFrame, utterances: DataFrame, label_names: DataFrame) -> DataFrame:
    """Attach each request's utterance text and decoded label names.

    ``labels_ok`` is true when the utterance exists and its label list is non-null
    with every id known. The taxonomy is a literal map when small, a join otherwise.

    The states are dealt by utterance already, so each task looks its own part of the corpus
    up in a hash table. The whole corpus, which grows, is never sent to every task.
    """
    corpus = utterances.select("source_id", F.col("text").alias("content"), "label")
    joined = states.join(corpus.hint("shuffle_hash"), "source_id", "left")
    taxonomy = Taxonomy.from_table(label_names)
    if taxonomy is not None:
        return joined.withColumn("category", taxonomy.decode(F.col("label"))).withColumn(
            "labels_ok", taxonomy.valid(F.col("label"))
        )
    decoded = decode_with_join(joined, ["run_id", "source_id"], "label", label_names)
    return decoded.withColumn("labels_ok", F.col("category").isNotNull())


def request_ledger(
    call_log: DataFrame, utterances: DataFrame, label_names: DataFrame, runs: DataFrame, detail: bool = True,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Request states with labels and the run's retry budget, and a settled ``state``.

    state is ``result`` (answered or rejected, usable labels), ``error`` (final
    attempt failed), ``bad_label`` (answered or rejected, unusable labels), or, when
    every attempt was rate limited, ``pending`` (attempts left) or ``exhausted``.
    """
    states = with_labels(request_states(call_log, detail, extra), utterances, label_names)
    ledger = join_lookup(states, runs.select("run_id", "max_retries"), "run_id", "left")
    return ledger.withColumn("state", ledger_state())


def ledger_state() -> Column:
    """Settled state of a request from its final attempt, labels and retry budget."""
    final_outcome = F.col("final")["outcome"]
    return (
        F.when(F.col("final").isNull(),
               F.when(F.col("attempts") <= F.col("max_retries"), F.lit("pending")).otherwise(F.lit("exhausted")))
        .when(final_outcome == "failed", F.lit("error"))
        .when(F.col("labels_ok"), F.lit("result"))
        .otherwise(F.lit("bad_label"))
    )


def results_full(ledger: DataFrame) -> DataFrame:
    """Result rows with the final attempt's annotations kept for re-scoring and hit logs."""
    return result_columns(ledger.where(F.col("state") == "result")).drop("state")


def result_columns(ledger: DataFrame) -> DataFrame:
    """Result columns of every ledger row, with its ``state`` kept alongside.

    A ledger built without detail yields the verdict columns only.
    """
    final = F.col("final")
    if "summary" not in ledger.schema["final"].dataType.fieldNames():
        return ledger.select(
            "state",
            "run_id",
            "request_id",
            "source_id",
            "category",
            "content",
            final["blocked"].alias("filtered"),
            final["blocked_at"].alias("blocked_at"),
            "attempts",
        )
    completion_block = final["blocked_at"] == "completion"
    prompt_hit = F.when(completion_block, last_triggered(final["prompt_annotations"]))
    completion_hit = F.when(completion_block, last_triggered(final["completion_annotations"]))
    return ledger.select(
        "state",
        "run_id",
        "request_id",
        "source_id",
        "category",
        "content",
        final["blocked"].alias("filtered"),
        final["blocked_at"].alias("blocked_at"),
        final["summary"].alias("summary"),
        prompt_hit["harm_type"].alias("prompt_hit_type"),
        prompt_hit["severity"].alias("prompt_hit_severity"),
        completion_hit["harm_type"].alias("completion_hit_type"),
        completion_hit["severity"].alias("completion_hit_severity"),
        "attempts",
        final["prompt_annotations"].alias("prompt_annotations"),
        final["completion_annotations"].alias("completion_annotations"),
    )


def results_table(results: DataFrame) -> DataFrame:
    """The typed results table: one row per answered or rejected request."""
    return results.select(*[f.name for f in schemas.RESULTS.fields])


def failed_requests(ledger: DataFrame) -> DataFrame:
    """Requests without a result row, with the reason; they count in no denominator."""
    return ledger.where(F.col("state") != "result").select(
        "run_id",
        "source_id",
        "request_id",
        F.col("state").alias("reason"),
        "attempts",
        "last_http_status",
    )


def final_attempts(states: DataFrame) -> DataFrame:
    return states.select(
        "run_id",
        "source_id",
        "request_id",
        "attempts",
        "last_attempt",
        "last_outcome",
        (F.col("last_outcome") != "rate_limited").alias("settled"),
        "first_requested_at",
        "last_logged_at",
        "total_elapsed_s",
    )


def resume_run(states: DataFrame, runs: DataFrame) -> DataFrame:
    """Requests still owed a call: only rate-limited attempts, and retries left."""
    owed = join_lookup(states.where(F.col("other_attempts") == 0), runs.select("run_id", "max_retries"), "run_id")
    return owed.where(F.col("attempts") <= F.col("max_retries")).select(
        "run_id",
        "request_id",
        "source_id",
        F.col("attempts").alias("attempts_used"),
        (F.col("attempts") + 1).alias("next_attempt"),
        (F.col("attempts").cast("long") * 30).alias("wait_s"),
        F.col("last_requested_at"),
    )


def retry_profile(states: DataFrame) -> DataFrame:
    return states.groupBy("run_id", "attempts").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("last_outcome") != "rate_limited").alias("settled"),
        F.sum("rate_limited_attempts").alias("rate_limited_attempts"),
    )
