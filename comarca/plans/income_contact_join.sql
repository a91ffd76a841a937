-- Income per municipality-year with the contact counts of its postcode.
WITH income AS (
  SELECT
    CASE WHEN regexp_matches(m, '(?s)^([0-9]{5})[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+(.*)$') THEN regexp_extract(m, '(?s)^([0-9]{5})[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+(.*)$', 2) END AS Municipios,
    CASE WHEN regexp_matches(m, '(?s)^([0-9]{5})[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+(.*)$') THEN regexp_extract(m, '(?s)^([0-9]{5})[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+(.*)$', 1) END AS CP,
    CASE WHEN regexp_full_match(p, '[+-]?[0-9]+') THEN TRY_CAST(p AS INTEGER) END AS Periodo,
    CASE WHEN regexp_full_match(t, '\.+') THEN NULL WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t AS DOUBLE) END AS total,
    d AS distritos,
    s AS secciones
  FROM (
    SELECT CASE WHEN municipios IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE municipios END AS m, CASE WHEN periodo IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE periodo END AS p, CASE WHEN total IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE total END AS t,
           CASE WHEN distritos IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE distritos END AS d, CASE WHEN secciones IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE secciones END AS s
    FROM income_rows
  )
),
kept AS (SELECT * FROM income WHERE Periodo IN (2019, 2020)),
group_median AS (
  SELECT Municipios, Periodo, median(total) AS gm FROM kept WHERE Municipios IS NOT NULL GROUP BY 1, 2
),
step1 AS (
  SELECT k.*, CASE WHEN k.Municipios IS NOT NULL THEN coalesce(k.total, g.gm) END AS t1
  FROM kept k LEFT JOIN group_median g ON k.Municipios = g.Municipios AND k.Periodo = g.Periodo
),
imputed AS (
  SELECT *, CASE WHEN Municipios IS NOT NULL THEN coalesce(t1, (SELECT median(t1) FROM step1)) END AS total_imputed
  FROM step1
),
income_summary AS (
  SELECT Municipios, CP, Periodo, median(total_imputed)::DOUBLE AS total_imputed
  FROM imputed WHERE Municipios IS NOT NULL AND CP IS NOT NULL GROUP BY 1, 2, 3
),
contact AS (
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
SELECT i.Municipios, i.CP, i.Periodo, i.total_imputed, k.total_DNIs, k.Alarma, k.Chalet, k.Duplex, k.Estudio, k.Piso, k.Seguro_hogar, k.Atico
FROM income_summary i LEFT JOIN contact_summary k ON k.CP = regexp_replace(i.CP, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')
