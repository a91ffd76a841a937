-- Per person, the stretches of export lines without a pause of more than half an hour.
WITH lines AS (
  SELECT DISTINCT source_file, line_no, dni, answered_at,
    CASE WHEN funnel_q NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN funnel_q END AS funnel_q,
    CASE WHEN session_id NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')
      THEN regexp_replace(regexp_replace(regexp_replace(session_id, '^b[''"]', ''), '[''"]$', ''), '=+$', '') END AS session
  FROM contact_answers
  WHERE dni NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')
),
compared AS (
  SELECT *, lag(answered_at) OVER (PARTITION BY dni ORDER BY answered_at, source_file, line_no) AS before FROM lines
),
numbered AS (
  SELECT *, count(*) FILTER (before IS NULL OR answered_at > before + INTERVAL 30 MINUTE)
    OVER (PARTITION BY dni ORDER BY answered_at, source_file, line_no) AS visit
  FROM compared
)
SELECT dni, visit, min(answered_at) AS first_at, max(answered_at) AS last_at, count(*) AS n_lines,
  count(funnel_q) AS n_answers, count(DISTINCT session) AS n_sessions
FROM numbered GROUP BY dni, visit
