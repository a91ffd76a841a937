-- Per person, the stretches of export lines with the same well-formed postcode, in order of answer.
WITH lines AS (
  SELECT DISTINCT source_file, line_no, dni, answered_at,
    regexp_replace(cp, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS CP
  FROM contact_answers
  WHERE dni NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')
),
compared AS (
  SELECT *, lag(CP) OVER (PARTITION BY dni ORDER BY answered_at, source_file, line_no) AS before
  FROM lines WHERE regexp_full_match(CP, '[0-9]{5}')
),
numbered AS (
  SELECT *, count(*) FILTER (before IS NULL OR before <> CP)
    OVER (PARTITION BY dni ORDER BY answered_at, source_file, line_no) AS stay
  FROM compared
)
SELECT dni, stay, CP, min(answered_at) AS first_at, max(answered_at) AS last_at, count(*) AS n_lines
FROM numbered GROUP BY dni, stay, CP
