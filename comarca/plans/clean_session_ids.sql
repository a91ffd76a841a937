-- Distinct raw session tokens, cleaned, with row counts.
SELECT session_id,
  regexp_replace(regexp_replace(regexp_replace(session_id, '^b[''"]', ''), '[''"]$', ''), '=+$', '') AS session_clean,
  count(*) AS n_rows
FROM (SELECT CASE WHEN session_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE session_id END AS session_id FROM contact_answers) WHERE session_id IS NOT NULL GROUP BY session_id
