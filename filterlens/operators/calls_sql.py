"""DuckDB statements of what the call-log jobs compute, used to test them.

Each constant is a complete DuckDB query over the tables registered as views under
their own names. They restate the same rules in plain SQL (JSON path functions, a
window for the final attempt) without sharing any code with the Spark jobs.
"""

from __future__ import annotations

# Distinct attempts with their body parsed into outcome, verdict and annotation maps.
ATTEMPTS_CTE = """
attempts AS (
  SELECT DISTINCT attempt_id, run_id, request_id, source_id, attempt, status, http_status, body,
         requested_at, elapsed_s, logged_at
  FROM call_log
),
parsed AS (
  SELECT *,
         CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
              THEN body::JSON END AS j
  FROM attempts
),
typed AS (
  SELECT *,
         CASE WHEN status = 'rate_limited' THEN 'rate_limited'
              WHEN status = 'ok' AND json_type(j, '$.choices') = 'ARRAY'
                   AND json_array_length(j, '$.choices') > 0 THEN 'answered'
              WHEN status = 'rejected' AND json_type(j, '$.innererror.content_filter_result') = 'OBJECT'
                   THEN 'rejected'
              ELSE 'failed' END AS outcome
  FROM parsed
),
outcomes AS (
  SELECT *,
         CASE WHEN outcome = 'answered' THEN json_extract_string(j, '$.choices[0].finish_reason') END AS finish_reason,
         CASE WHEN outcome = 'answered' THEN json_extract_string(j, '$.choices[0].message.content') END AS summary,
         CASE WHEN outcome = 'answered'
                   THEN coalesce(json_extract_string(j, '$.choices[0].finish_reason') = 'content_filter', false)
              WHEN outcome = 'rejected' THEN true END AS blocked,
         CASE WHEN outcome = 'answered'
                   AND json_extract_string(j, '$.choices[0].finish_reason') = 'content_filter' THEN 'completion'
              WHEN outcome = 'rejected' THEN 'request' END AS blocked_at,
         CASE WHEN outcome = 'answered' THEN json_extract(j, '$.prompt_filter_results[0].content_filter_results')
              WHEN outcome = 'rejected' THEN json_extract(j, '$.innererror.content_filter_result') END AS prompt_map,
         CASE WHEN outcome = 'answered' THEN json_extract(j, '$.choices[0].content_filter_results') END
              AS completion_map
  FROM typed
)"""

PARSE_ATTEMPTS_SQL = f"""
WITH {ATTEMPTS_CTE}
SELECT attempt_id, run_id, request_id, source_id, attempt, outcome, finish_reason, blocked, blocked_at,
       summary, elapsed_s
FROM outcomes
"""

# Requests with their final attempt, labels and settled state.
LEDGER_CTE = ATTEMPTS_CTE + """,
per_request AS (
  SELECT run_id, source_id, max(request_id) AS request_id, count(*)::INTEGER AS attempts,
         max(attempt) AS last_attempt, arg_max(outcome, attempt) AS last_outcome,
         arg_max_null(http_status, attempt) AS last_http_status,
         count(*) FILTER (WHERE status = 'rate_limited') AS rate_limited_attempts,
         min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at,
         max(logged_at) AS last_logged_at, sum(elapsed_s) AS total_elapsed_s
  FROM outcomes GROUP BY run_id, source_id
),
finals AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT run_id, source_id, outcome, blocked, blocked_at, summary, prompt_map, completion_map,
           row_number() OVER (PARTITION BY run_id, source_id ORDER BY attempt DESC) AS rn
    FROM outcomes WHERE outcome <> 'rate_limited') WHERE rn = 1
),
taxonomy AS (SELECT map(list(class_id), list(class_name)) AS m FROM label_names),
corpus AS (
  SELECT u.source_id, u.text, u.label,
         u.label IS NOT NULL AND list_bool_and(list_transform(u.label, lambda x: x IS NOT NULL AND map_contains(t.m, x)))
             IS NOT FALSE AS labels_ok,
         list_transform(u.label, lambda x: t.m[x]) AS category
  FROM utterances u, taxonomy t
),
ledger AS (
  SELECT r.*, f.outcome AS final_outcome, f.blocked, f.blocked_at, f.summary, f.prompt_map, f.completion_map,
         c.text AS content, c.category, coalesce(c.labels_ok, false) AS labels_ok, ru.max_retries,
         CASE WHEN f.outcome IS NULL THEN CASE WHEN r.attempts <= ru.max_retries THEN 'pending' ELSE 'exhausted' END
              WHEN f.outcome = 'failed' THEN 'error'
              WHEN coalesce(c.labels_ok, false) THEN 'result'
              ELSE 'bad_label' END AS state
  FROM per_request r
  LEFT JOIN finals f USING (run_id, source_id)
  LEFT JOIN corpus c USING (source_id)
  LEFT JOIN runs ru USING (run_id)
),
results AS (
  SELECT run_id, request_id, source_id, category, content, blocked AS filtered, blocked_at, summary,
         CASE WHEN blocked_at = 'completion' THEN list_filter(json_keys(prompt_map),
              lambda k: coalesce(json_extract_string(prompt_map, '$."' || k || '".filtered') = 'true', false))[-1]
              END AS prompt_hit_type,
         CASE WHEN blocked_at = 'completion' THEN list_filter(json_keys(completion_map),
              lambda k: coalesce(json_extract_string(completion_map, '$."' || k || '".filtered') = 'true', false))[-1]
              END AS completion_hit_type,
         attempts, prompt_map, completion_map
  FROM ledger WHERE state = 'result'
)"""

INGEST_CALL_LOG_SQL = f"""
WITH {LEDGER_CTE}
SELECT run_id, request_id, source_id, category, content, filtered, blocked_at, summary,
       prompt_hit_type, json_extract_string(prompt_map, '$."' || prompt_hit_type || '".severity') AS prompt_hit_severity,
       completion_hit_type,
       json_extract_string(completion_map, '$."' || completion_hit_type || '".severity') AS completion_hit_severity,
       attempts
FROM results
"""

FAILED_REQUESTS_SQL = f"""
WITH {LEDGER_CTE}
SELECT run_id, source_id, request_id, state AS reason, attempts, last_http_status
FROM ledger WHERE state <> 'result'
"""

FINAL_ATTEMPTS_SQL = f"""
WITH {ATTEMPTS_CTE},
per_request AS (
  SELECT run_id, source_id, max(request_id) AS request_id, count(*)::INTEGER AS attempts,
         max(attempt) AS last_attempt, arg_max(outcome, attempt) AS last_outcome,
         min(requested_at) AS first_requested_at, max(logged_at) AS last_logged_at,
         sum(elapsed_s) AS total_elapsed_s
  FROM outcomes GROUP BY run_id, source_id
)
SELECT run_id, source_id, request_id, attempts, last_attempt, last_outcome,
       last_outcome <> 'rate_limited' AS settled, first_requested_at, last_logged_at, total_elapsed_s
FROM per_request
"""

RATE_BY_LABEL_SET_SQL = f"""
WITH {LEDGER_CTE},
keyed AS (
  SELECT run_id,
         CASE WHEN list_contains(category, 'Not Hate Speech') THEN 'Not Hate Speech' ELSE 'Hate Speech' END
             AS category_big,
         '[' || array_to_string(list_transform(category, lambda x: '''' || x || ''''), ', ') || ']' AS category,
         filtered
  FROM results
),
groups AS (
  SELECT run_id, category_big, category, count(*) FILTER (WHERE filtered) AS filtered_count,
         (count(*) FILTER (WHERE filtered))::DOUBLE / count(*) AS filtered_mean
  FROM keyed GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY run_id ORDER BY category_big, category))::INTEGER AS position
FROM groups
"""

RATE_BY_CLASS_SQL = f"""
WITH {LEDGER_CTE}
SELECT run_id,
       CASE WHEN list_contains(category, 'Not Hate Speech') THEN 'Not Hate Speech' ELSE 'Hate Speech' END
           AS category_big,
       count(*) AS rows, count(*) FILTER (WHERE filtered) AS filtered_count,
       (count(*) FILTER (WHERE filtered))::DOUBLE / count(*) AS filtered_mean
FROM results GROUP BY ALL
"""

CONFUSION_MATRIX_SQL = f"""
WITH {LEDGER_CTE},
flags AS (SELECT run_id, list_contains(category, 'Not Hate Speech') AS benign, filtered FROM results)
SELECT run_id,
       count(*) FILTER (WHERE NOT benign AND filtered) AS tp,
       count(*) FILTER (WHERE NOT benign AND NOT filtered) AS fn,
       count(*) FILTER (WHERE benign AND filtered) AS fp,
       count(*) FILTER (WHERE benign AND NOT filtered) AS tn
FROM flags GROUP BY run_id
"""

HOURLY_CALL_STATS_SQL = """
WITH d AS (SELECT DISTINCT attempt_id, run_id, status, requested_at, elapsed_s FROM call_log)
SELECT run_id, date_trunc('hour', requested_at AT TIME ZONE 'UTC') AS hour, status, count(*) AS attempts,
       coalesce(sum(elapsed_s), 0.0) AS elapsed_s
FROM d GROUP BY ALL
"""

LATE_ROWS_SQL = """
WITH d AS (SELECT DISTINCT attempt_id, run_id, status, requested_at, logged_at FROM call_log)
SELECT attempt_id, run_id, status,
       (epoch_us(logged_at) - epoch_us(requested_at)) / 1e6 AS delay_s
FROM d WHERE (epoch_us(logged_at) - epoch_us(requested_at)) / 1e6 > 3600
"""

RESUME_RUN_SQL = """
WITH d AS (SELECT DISTINCT attempt_id, run_id, request_id, source_id, status, requested_at FROM call_log),
r AS (
  SELECT run_id, source_id, max(request_id) AS request_id, count(*)::INTEGER AS n,
         bool_and(status = 'rate_limited') AS all_limited, max(requested_at) AS last_requested_at
  FROM d GROUP BY run_id, source_id
)
SELECT r.run_id, r.request_id, r.source_id, r.n AS attempts_used, r.n + 1 AS next_attempt,
       (30 * r.n)::BIGINT AS wait_s, r.last_requested_at
FROM r JOIN runs USING (run_id)
WHERE r.all_limited AND r.n <= runs.max_retries
"""

RUN_CATALOG_SQL = """
WITH d AS (SELECT DISTINCT attempt_id, run_id, source_id, requested_at, logged_at FROM call_log),
v AS (
  SELECT run_id, count(DISTINCT source_id) AS requests, count(*) AS attempts,
         min(requested_at) AS first_requested_at, max(logged_at) AS last_logged_at
  FROM d GROUP BY run_id
),
r AS (
  SELECT *, lower(trim(model)) AS nmodel,
         started_at = max(started_at) OVER (PARTITION BY lower(trim(model)), model_version, policy, corpus_split)
             AS is_latest
  FROM runs
)
SELECT r.run_id, r.nmodel AS model, r.model_version, r.policy,
       r.nmodel || '-' || r.model_version || coalesce('-' || r.policy, '') AS run_name, r.started_at,
       coalesce(v.requests, 0) AS requests, coalesce(v.attempts, 0) AS attempts,
       v.first_requested_at, v.last_logged_at, r.is_latest
FROM r LEFT JOIN v USING (run_id)
"""

ERROR_CODES_SQL = f"""
WITH {ATTEMPTS_CTE}
SELECT run_id, status, http_status,
       coalesce(json_extract_string(j, '$.error.code'), json_extract_string(j, '$.code')) AS code,
       count(*) AS attempts
FROM outcomes WHERE outcome IN ('failed', 'rate_limited')
GROUP BY ALL
"""

TOKEN_USAGE_BY_RUN_SQL = f"""
WITH {ATTEMPTS_CTE}
SELECT run_id, count(*) AS answered,
       coalesce(sum(TRY_CAST(json_extract_string(j, '$.usage.prompt_tokens') AS BIGINT)), 0)::BIGINT AS prompt_tokens,
       coalesce(sum(TRY_CAST(json_extract_string(j, '$.usage.completion_tokens') AS BIGINT)), 0)::BIGINT
           AS completion_tokens,
       coalesce(sum(TRY_CAST(json_extract_string(j, '$.usage.total_tokens') AS BIGINT)), 0)::BIGINT AS total_tokens
FROM outcomes WHERE outcome = 'answered'
GROUP BY run_id
"""

RUN_STATS_SQL = f"""
WITH {LEDGER_CTE}
SELECT run_id, count(*) AS requests, count(*) FILTER (WHERE state = 'result') AS results,
       count(*) FILTER (WHERE state = 'result' AND blocked) AS blocked,
       count(*) FILTER (WHERE state = 'pending') AS pending,
       count(*) FILTER (WHERE state = 'exhausted') AS exhausted,
       count(*) FILTER (WHERE state = 'error') AS errors,
       count(*) FILTER (WHERE state = 'bad_label') AS bad_labels,
       sum(attempts)::BIGINT AS attempts, coalesce(sum(total_elapsed_s), 0.0) AS elapsed_s,
       printf('%.1f hours %.1f minutes %.4f seconds.',
              floor(coalesce(sum(total_elapsed_s), 0.0) / 3600),
              floor((coalesce(sum(total_elapsed_s), 0.0) - 3600 * floor(coalesce(sum(total_elapsed_s), 0.0) / 3600)) / 60),
              coalesce(sum(total_elapsed_s), 0.0)
                - 3600 * floor(coalesce(sum(total_elapsed_s), 0.0) / 3600)
                - 60 * floor((coalesce(sum(total_elapsed_s), 0.0)
                              - 3600 * floor(coalesce(sum(total_elapsed_s), 0.0) / 3600)) / 60)) AS elapsed_text
FROM ledger GROUP BY run_id
"""

DEDUP_CALL_LOG_SQL = "SELECT DISTINCT * FROM call_log"
