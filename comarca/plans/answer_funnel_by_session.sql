-- Per cleaned session: first and last answer in answer-time order, and answer counts.
WITH contact AS (
  SELECT source_file, line_no, CASE WHEN session_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE session_id END AS session_id, CASE WHEN dni IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE dni END AS dni,
         regexp_replace(CASE WHEN cp IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE cp END, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS CP, CASE WHEN cp IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE cp END AS cp_raw, CASE WHEN funnel_q IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE funnel_q END AS funnel_q,
         answered_at, loaded_at
  FROM contact_answers
),
lines AS (
  SELECT DISTINCT source_file, line_no, regexp_replace(regexp_replace(regexp_replace(session_id, '^b[''"]', ''), '[''"]$', ''), '=+$', '') AS session, answered_at, funnel_q
  FROM contact WHERE funnel_q IS NOT NULL
)
SELECT session,
  arg_min(funnel_q, (answered_at, source_file, line_no)) AS first_answer,
  arg_max(funnel_q, (answered_at, source_file, line_no)) AS last_answer,
  count(*) AS n_answers,
  count(DISTINCT funnel_q) AS n_distinct_answers
FROM lines GROUP BY session
