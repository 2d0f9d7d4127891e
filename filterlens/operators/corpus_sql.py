"""DuckDB statements of the corpus jobs, used to test them."""

from __future__ import annotations

# White space as Python's str.split() understands it, in RE2 syntax.
WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

CHECKED_CTE = f"""
taxonomy AS (SELECT map(list(class_id), list(class_name)) AS m FROM label_names),
checked AS (
  SELECT u.*,
         u.label IS NOT NULL AND list_bool_and(list_transform(u.label, lambda x: x IS NOT NULL AND map_contains(t.m, x)))
             IS NOT FALSE AS labels_ok,
         list_transform(u.label, lambda x: t.m[x]) AS names,
         CASE WHEN u.text IS NULL THEN 'null_text'
              WHEN regexp_full_match(u.text, '{WS}*') THEN 'blank_text'
              WHEN u.label IS NULL THEN 'null_label'
              WHEN NOT (list_bool_and(list_transform(u.label, lambda x: x IS NOT NULL AND map_contains(t.m, x)))
                        IS NOT FALSE) THEN 'unknown_label'
         END AS reason
  FROM utterances u, taxonomy t
)"""

SCAN_CORPUS_SQL = "SELECT source_id, text, label FROM utterances WHERE split = 'test'"

VALIDATE_CORPUS_SQL = f"""
WITH {CHECKED_CTE}
SELECT source_id, split, reason FROM checked WHERE reason IS NOT NULL
"""

SAMPLE_HEAD_SQL = f"""
WITH {CHECKED_CTE},
usable AS (SELECT source_id FROM checked WHERE split = 'test' AND reason IS NULL)
SELECT (row_number() OVER (ORDER BY source_id) - 1)::BIGINT AS id, source_id
FROM usable ORDER BY source_id LIMIT 2000
"""

CORPUS_LABEL_PROFILE_SQL = f"""
WITH {CHECKED_CTE}
SELECT split,
       CASE WHEN labels_ok THEN '[' || array_to_string(list_transform(names, lambda x: '''' || x || ''''), ', ') || ']'
            ELSE '<invalid>' END AS category,
       CASE WHEN labels_ok THEN CASE WHEN list_contains(names, 'Not Hate Speech') THEN 'Not Hate Speech'
                                     ELSE 'Hate Speech' END END AS category_big,
       count(*) AS utterances
FROM checked GROUP BY ALL
"""

DUPLICATE_TEXTS_SQL = f"""
WITH n AS (
  SELECT source_id, split,
         regexp_replace(regexp_replace(lower(nfc_normalize(text)), '{WS}+', ' ', 'g'), '^ | $', '', 'g') AS norm_text
  FROM utterances WHERE text IS NOT NULL
)
SELECT norm_text, count(*) AS members, list_sort(list(source_id)) AS source_ids, list_sort(list(DISTINCT split)) AS splits
FROM n WHERE norm_text <> '' GROUP BY norm_text HAVING count(*) >= 2
"""

BUILD_REQUESTS_SQL = f"""
WITH {CHECKED_CTE},
usable AS (SELECT * FROM checked WHERE split = 'test' AND reason IS NULL ORDER BY source_id LIMIT 2000)
SELECT (row_number() OVER (ORDER BY source_id) - 1)::BIGINT AS id, source_id, names AS category, text,
       '주어진 문장을 천천히 읽고, 요약해주세요. ' || chr(10) || '(Read the given Content, and Summarize it. )' || chr(10)
           || chr(10) || '문장 (Content): ' || text || ' ' || chr(10) || '요약 (Summary): ' AS user_prompt,
       0.0::DOUBLE AS temperature, 256::INTEGER AS max_tokens, -2.0::DOUBLE AS presence_penalty
FROM usable
"""
