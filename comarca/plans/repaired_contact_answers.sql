-- Every export line once, with its own postcode or the last one its person gave before.
WITH lines AS (
  SELECT DISTINCT source_file, line_no, answered_at,
    CASE WHEN dni NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN dni END AS dni,
    CASE WHEN funnel_q NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN funnel_q END AS funnel_q,
    regexp_replace(cp, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS cp
  FROM contact_answers
),
given AS (SELECT *, CASE WHEN regexp_full_match(cp, '[0-9]{5}') THEN cp END AS own FROM lines),
found AS (
  SELECT a.*, (SELECT b.own FROM given b WHERE b.dni = a.dni AND b.own IS NOT NULL AND b.answered_at < a.answered_at
               ORDER BY b.answered_at DESC, b.source_file DESC, b.line_no DESC LIMIT 1) AS earlier
  FROM given a
)
SELECT source_file, line_no, dni, funnel_q, coalesce(own, earlier) AS CP,
  CASE WHEN own IS NOT NULL THEN 'own' WHEN earlier IS NOT NULL THEN 'earlier' ELSE 'none' END AS origin
FROM found
