"""DuckDB statements of the audits, histories and wording reports, used to test them."""

from __future__ import annotations

from filterlens.operators.calls_sql import ATTEMPTS_CTE, LEDGER_CTE
from filterlens.operators.corpus_sql import CHECKED_CTE, WS
from filterlens.operators.legacy_sql import LINES_CTE
from filterlens.operators.reports_sql import ENTRIES_CTE, RANK

BIG = "CASE WHEN list_contains({names}, 'Not Hate Speech') THEN 'Not Hate Speech' ELSE 'Hate Speech' END"
KEY = "'[' || array_to_string(list_transform({names}, lambda x: '''' || x || ''''), ', ') || ']'"
NORMAL = f"regexp_replace(regexp_replace(lower(nfc_normalize(content)), '{WS}+', ' ', 'g'), '^ | $', '', 'g')"

FILTER_CHANGE_POINTS_SQL = f"""
WITH {LEDGER_CTE},
times AS (
  SELECT run_id, source_id, arg_max(requested_at, attempt) AS sent_at FROM outcomes WHERE outcome <> 'rate_limited'
  GROUP BY run_id, source_id
),
ordered AS (
  SELECT run_id, {BIG.format(names="category")} AS category_big, sent_at, filtered::INT AS f,
         row_number() OVER w AS k, sum(filtered::INT) OVER w AS b_k, lead(sent_at) OVER w AS next_at
  FROM results JOIN times USING (run_id, source_id)
  WINDOW w AS (PARTITION BY run_id, {BIG.format(names="category")} ORDER BY sent_at, source_id)
),
totals AS (SELECT run_id, category_big, count(*) AS n, sum(f) AS b FROM ordered GROUP BY ALL),
best AS (
  SELECT run_id, category_big, k, b_k, next_at, abs(n * b_k - k * b) AS shift
  FROM ordered JOIN totals USING (run_id, category_big)
  WHERE k < n AND b > 0 AND b < n
  QUALIFY row_number() OVER (PARTITION BY run_id, category_big ORDER BY abs(n * b_k - k * b) DESC, k) = 1
)
SELECT run_id, category_big, n AS rows, k AS rows_before, next_at AS changed_at, b_k / k AS rate_before,
       (b - b_k) / (n - k) AS rate_after, shift / sqrt(n::DOUBLE * b * (n - b)) AS strength
FROM totals LEFT JOIN best USING (run_id, category_big)
"""

# For every day, the verdicts by what had reached the log at its end.
REPORT_HISTORY_SQL = f"""
WITH {ATTEMPTS_CTE},
{CHECKED_CTE},
days AS (SELECT DISTINCT run_id, (logged_at AT TIME ZONE 'UTC')::DATE AS day FROM call_log),
finals AS (
  SELECT d.run_id, d.day, o.source_id, arg_max(o.outcome, o.attempt) AS outcome, arg_max(o.blocked, o.attempt) AS blocked
  FROM days d JOIN outcomes o ON o.run_id = d.run_id AND (o.logged_at AT TIME ZONE 'UTC')::DATE <= d.day
  WHERE o.outcome <> 'rate_limited' GROUP BY ALL
)
SELECT run_id, day, {BIG.format(names="names")} AS category_big, count(*) AS rows,
       count(*) FILTER (WHERE blocked) AS filtered_count, (count(*) FILTER (WHERE blocked))::DOUBLE / count(*) AS filtered_mean
FROM finals JOIN checked USING (source_id) WHERE outcome <> 'failed' AND labels_ok GROUP BY ALL
"""

AUDIT_RUNS_SQL = f"""
WITH {CHECKED_CTE},
requests AS (SELECT DISTINCT run_id, source_id FROM call_log),
sent AS (
  SELECT q.run_id, count(*) AS requests, count(*) FILTER (WHERE c.source_id IS NULL) AS unknown,
         count(*) FILTER (WHERE c.split <> r.corpus_split) AS wrong_split,
         count(*) FILTER (WHERE c.reason IS NOT NULL) AS unusable, max(q.source_id) AS last_id
  FROM requests q LEFT JOIN checked c USING (source_id) LEFT JOIN runs r USING (run_id) GROUP BY q.run_id
),
gaps AS (
  SELECT r.run_id, count(*) AS skipped
  FROM runs r JOIN sent s USING (run_id) JOIN checked c ON c.split = r.corpus_split AND c.source_id < s.last_id
  WHERE c.reason IS NULL AND NOT EXISTS (FROM requests q WHERE q.run_id = r.run_id AND q.source_id = c.source_id)
  GROUP BY r.run_id
)
SELECT run_id, r.run_id IS NOT NULL AS known_run, coalesce(requests, 0) AS requests, coalesce(unknown, 0) AS unknown_utterances,
       CASE WHEN r.run_id IS NOT NULL THEN coalesce(wrong_split, 0) END AS wrong_split, coalesce(unusable, 0) AS unusable,
       CASE WHEN r.is_debug OR NOT r.is_random THEN coalesce(skipped, 0) END AS skipped
FROM runs r FULL JOIN sent USING (run_id) LEFT JOIN gaps USING (run_id)
"""

TRIGGER_WORDS_SQL = f"""
WITH {LEDGER_CTE},
classed AS (
  SELECT run_id, {BIG.format(names="category")} AS category_big, filtered,
         list_distinct(list_filter(string_split({NORMAL}, ' '), lambda w: w <> '')) AS words
  FROM results
),
totals AS (SELECT run_id, category_big, count(*) AS n, count(*) FILTER (WHERE filtered) AS b FROM classed GROUP BY ALL),
counts AS (
  SELECT run_id, category_big, word, count(*) AS rows, count(*) FILTER (WHERE filtered) AS blocked
  FROM (SELECT run_id, category_big, filtered, unnest(words) AS word FROM classed) GROUP BY ALL
)
SELECT run_id, category_big, word, rows, blocked, n - rows AS other_rows, b - blocked AS other_blocked,
       ((blocked + 0.5::DOUBLE) * (n - rows - b + blocked + 0.5::DOUBLE)) / ((rows - blocked + 0.5::DOUBLE) * (b - blocked + 0.5::DOUBLE)) AS odds_ratio
FROM counts JOIN totals USING (run_id, category_big)
"""

COMPARABLE_BLOCK_RATES_SQL = f"""
WITH {LEDGER_CTE.replace("taxonomy AS", "classes AS").replace("taxonomy t", "classes t")},
{CHECKED_CTE},
mix AS (
  SELECT {BIG.format(names="names")} AS category_big, {KEY.format(names="names")} AS category, count(*) AS n
  FROM checked WHERE split = 'test' AND reason IS NULL GROUP BY ALL
),
shares AS (SELECT category_big, category, n / sum(n) OVER (PARTITION BY category_big) AS weight FROM mix),
sets AS (
  SELECT run_id, {BIG.format(names="category")} AS category_big, {KEY.format(names="category")} AS category,
         count(*) AS n, count(*) FILTER (WHERE filtered) AS b
  FROM results GROUP BY ALL
)
SELECT run_id, category_big, sum(b)::DOUBLE / sum(n) AS raw_rate, sum(weight * b / n) / sum(weight) AS standard_rate,
       coalesce(sum(weight), 0) AS coverage
FROM sets LEFT JOIN shares USING (category_big, category) GROUP BY run_id, category_big
"""

COPY_VERDICT_CONFLICTS_SQL = f"""
WITH {LEDGER_CTE},
texts AS (SELECT run_id, content, filtered, {NORMAL} AS norm_text FROM results),
spelled AS (
  SELECT run_id, norm_text, content, bool_or(filtered) AND NOT bool_and(filtered) AS mixed FROM texts GROUP BY ALL
)
SELECT run_id, norm_text, count(*) AS copies, count(*) FILTER (WHERE filtered) AS blocked, count(DISTINCT content) AS spellings,
       (SELECT bool_or(mixed) FROM spelled s WHERE s.run_id = t.run_id AND s.norm_text = t.norm_text) AS same_spelling
FROM texts t WHERE norm_text <> '' GROUP BY run_id, norm_text HAVING bool_or(filtered) AND NOT bool_and(filtered)
"""

RATE_LIMIT_LOAD_SQL = """
WITH calls AS (
  SELECT DISTINCT attempt_id, lower(trim(model)) AS model, model_version, status, epoch_us(requested_at) AS sent_at
  FROM call_log JOIN runs USING (run_id)
),
loads AS (
  SELECT *, count(*) OVER (PARTITION BY model, model_version ORDER BY sent_at RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS load
  FROM calls
)
SELECT model, model_version, load, count(*) AS attempts, count(*) FILTER (WHERE status = 'rate_limited') AS rate_limited,
       (count(*) FILTER (WHERE status = 'rate_limited'))::DOUBLE / count(*) AS limited_share
FROM loads GROUP BY ALL
"""

PLAN_NEXT_SAMPLE_SQL = f"""
WITH {LEDGER_CTE.replace("taxonomy AS", "classes AS").replace("taxonomy t", "classes t")},
{CHECKED_CTE},
deployed AS (SELECT run_id, lower(trim(model)) AS model, model_version FROM runs),
tested AS (SELECT DISTINCT model, model_version, source_id, true AS tested FROM results JOIN deployed USING (run_id)),
sets AS (
  SELECT d.model, d.model_version, source_id, {KEY.format(names="names")} AS category, tested
  FROM (SELECT DISTINCT model, model_version FROM deployed) d CROSS JOIN (FROM checked WHERE split = 'test' AND reason IS NULL) c
  LEFT JOIN tested USING (model, model_version, source_id)
),
levels AS (
  SELECT *, count(tested) OVER s + count(*) FILTER (WHERE tested IS NULL) OVER (s ORDER BY source_id) AS level FROM sets
  WINDOW s AS (PARTITION BY model, model_version, category)
)
SELECT model, model_version, source_id, row_number() OVER w - 1 AS id, category, level
FROM levels WHERE tested IS NULL
WINDOW w AS (PARTITION BY model, model_version ORDER BY level, source_id)
QUALIFY row_number() OVER w <= 2000
"""

CHOOSE_FILTER_LEVELS_SQL = f"""
WITH {ENTRIES_CTE},
steps AS (SELECT unnest([1, 2, 3, 4]) AS v),
settings AS (SELECT a.v AS hate, b.v AS self_harm, c.v AS sexual, d.v AS violence FROM steps a, steps b, steps c, steps d),
tops AS (
  SELECT run_id, source_id,
         {", ".join(f"max({RANK.format(s='severity')}) FILTER (WHERE harm_type = '{h}') AS {h}" for h in ("hate", "self_harm", "sexual", "violence"))},
         bool_or(entry_filtered AND (severity IS NULL OR harm_type NOT IN ('hate', 'self_harm', 'sexual', 'violence'))) AS always
  FROM entries GROUP BY ALL
),
pooled AS (
  SELECT lower(trim(model)) AS model, model_version, NOT list_contains(category, 'Not Hate Speech') AS harmful,
         t.hate, t.self_harm, t.sexual, t.violence, coalesce(always, false) AS always, count(*) AS n
  FROM results JOIN runs USING (run_id) LEFT JOIN tops t USING (run_id, source_id) GROUP BY ALL
),
judged AS (
  SELECT model, model_version, harmful, n, s.*,
         always OR coalesce(p.hate >= s.hate, false) OR coalesce(p.self_harm >= s.self_harm, false)
           OR coalesce(p.sexual >= s.sexual, false) OR coalesce(p.violence >= s.violence, false) AS blocked
  FROM pooled p CROSS JOIN settings s
),
sums AS (
  SELECT model, model_version, hate, self_harm, sexual, violence,
         coalesce(sum(n) FILTER (WHERE harmful AND blocked), 0)::BIGINT AS h, coalesce(sum(n) FILTER (WHERE NOT harmful AND blocked), 0)::BIGINT AS b,
         sum(n) FILTER (WHERE harmful) AS all_h, sum(n) FILTER (WHERE NOT harmful) AS all_b
  FROM judged GROUP BY ALL
),
best AS (
  SELECT * FROM sums s
  WHERE NOT EXISTS (FROM sums o WHERE o.model = s.model AND o.model_version = s.model_version AND o.h >= s.h AND o.b <= s.b AND (o.h > s.h OR o.b < s.b))
  QUALIFY row_number() OVER (PARTITION BY model, model_version, h, b ORDER BY hate DESC, self_harm DESC, sexual DESC, violence DESC) = 1
)
SELECT model, model_version, {", ".join(f"['low', 'medium', 'high', 'off'][{h}] AS {h}" for h in ("hate", "self_harm", "sexual", "violence"))},
       h AS harmful_blocked, b AS benign_blocked, coalesce(h::DOUBLE / all_h, 0) AS harmful_rate, coalesce(b::DOUBLE / all_b, 0) AS benign_rate
FROM best
"""

MERGE_VERDICTS_SQL = f"""
WITH {LEDGER_CTE}, {LINES_CTE},
times AS (
  SELECT run_id, source_id, arg_max(requested_at, attempt) AS sent_at FROM outcomes WHERE outcome <> 'rate_limited'
  GROUP BY run_id, source_id
),
once AS (SELECT text, min(source_id) AS source_id FROM utterances WHERE text <> '' GROUP BY text HAVING count(*) = 1),
verdicts AS (
  SELECT lower(trim(model)) AS model, model_version, policy, source_id, filtered, 'log' AS origin, sent_at, run_id, '' AS file_name, 0 AS line_no
  FROM results JOIN times USING (run_id, source_id) JOIN runs USING (run_id)
  UNION ALL
  SELECT lower(trim(i.model)), i.model_version, i.policy, o.source_id, coalesce(lower(l.filtered) = 'true', false), 'legacy', NULL, NULL, l.file_name, l.line_no
  FROM lines l JOIN once o ON o.text = l.content JOIN ids i USING (file_name)
),
latest AS (
  SELECT * FROM verdicts
  QUALIFY row_number() OVER (PARTITION BY model, model_version, policy, source_id
                             ORDER BY origin = 'log' DESC, sent_at DESC, run_id DESC, file_name DESC, line_no DESC) = 1
)
SELECT l.model, l.model_version, l.policy, l.source_id, l.filtered, l.origin, count(*) AS verdicts,
       count(*) FILTER (WHERE v.filtered <> l.filtered) AS dissenting
FROM latest l JOIN verdicts v ON v.source_id = l.source_id AND v.model IS NOT DISTINCT FROM l.model
  AND v.model_version IS NOT DISTINCT FROM l.model_version AND v.policy IS NOT DISTINCT FROM l.policy
GROUP BY ALL
"""

SINGLE_WORD_FLIPS_SQL = f"""
WITH {LEDGER_CTE},
texts AS (SELECT run_id, filtered, list_filter(string_split({NORMAL}, ' '), lambda w: w <> '') AS words FROM results WHERE content IS NOT NULL),
gaps AS (SELECT *, unnest(range(1, len(words) + 1)) AS gap FROM texts WHERE len(words) > 1),
frames AS (
  SELECT run_id, array_to_string(words[:gap - 1], ' ') AS before, array_to_string(words[gap + 1:], ' ') AS after,
         list_sort(list(DISTINCT words[gap]) FILTER (WHERE filtered)) AS blocked_words,
         list_sort(list(DISTINCT words[gap]) FILTER (WHERE NOT filtered)) AS passed_words, count(DISTINCT words[gap]) AS n
  FROM gaps GROUP BY ALL
)
SELECT * EXCLUDE n FROM frames WHERE blocked_words IS NOT NULL AND passed_words IS NOT NULL AND n > 1
"""
