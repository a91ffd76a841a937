-- Distinct respondents per postcode, overall and for each answer.
WITH contact AS (
  SELECT source_file, line_no, CASE WHEN session_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE session_id END AS session_id, CASE WHEN dni IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE dni END AS dni,
         regexp_replace(CASE WHEN cp IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE cp END, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS CP, CASE WHEN cp IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE cp END AS cp_raw, CASE WHEN funnel_q IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE funnel_q END AS funnel_q,
         answered_at, loaded_at
  FROM contact_answers
),
triples AS (SELECT DISTINCT CP, funnel_q, dni FROM contact WHERE CP IS NOT NULL),
totals AS (SELECT CP, count(DISTINCT dni) AS total_DNIs FROM triples GROUP BY CP),
answers AS (
  SELECT CP,
    count(DISTINCT dni) FILTER (WHERE funnel_q = 'Alarma') AS Alarma,
    count(DISTINCT dni) FILTER (WHERE funnel_q = 'Chalet') AS Chalet,
    count(DISTINCT dni) FILTER (WHERE funnel_q = 'Dúplex') AS Duplex,
    count(DISTINCT dni) FILTER (WHERE funnel_q = 'Estudio') AS Estudio,
    count(DISTINCT dni) FILTER (WHERE funnel_q = 'Piso') AS Piso,
    count(DISTINCT dni) FILTER (WHERE funnel_q = 'Seguro hogar') AS Seguro_hogar,
    count(DISTINCT dni) FILTER (WHERE funnel_q = 'Ático') AS Atico
  FROM triples WHERE funnel_q IS NOT NULL GROUP BY CP
),
contact_summary AS (
  SELECT t.CP, t.total_DNIs, a.Alarma, a.Chalet, a.Duplex, a.Estudio, a.Piso, a.Seguro_hogar, a.Atico
  FROM totals t LEFT JOIN answers a ON t.CP = a.CP
)
SELECT * FROM contact_summary
