-- Share of a postcode's respondents who gave each answer.
WITH contact AS (
  SELECT source_file, line_no, CASE WHEN session_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE session_id END AS session_id, CASE WHEN dni IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE dni END AS dni,
         regexp_replace(CASE WHEN cp IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE cp END, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS CP, CASE WHEN cp IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE cp END AS cp_raw, CASE WHEN funnel_q IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE funnel_q END AS funnel_q,
         answered_at, loaded_at
  FROM contact_answers
),
a AS (SELECT CP, funnel_q AS answer, count(DISTINCT dni) AS respondents FROM contact
      WHERE CP IS NOT NULL AND funnel_q IS NOT NULL GROUP BY 1, 2),
t AS (SELECT CP, count(DISTINCT dni) AS total_DNIs FROM contact WHERE CP IS NOT NULL GROUP BY 1)
SELECT a.CP, a.answer, a.respondents, t.total_DNIs,
  CASE WHEN t.total_DNIs <> 0 THEN a.respondents / t.total_DNIs END AS share
FROM a JOIN t ON a.CP = t.CP
