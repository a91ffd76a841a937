-- Income values a hundred times above or below the median of their municipality.
WITH income AS (
  SELECT
    CASE WHEN regexp_matches(m, '(?s)^([0-9]{5})[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+(.*)$') THEN regexp_extract(m, '(?s)^([0-9]{5})[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+(.*)$', 2) END AS Municipios,
    CASE WHEN regexp_matches(m, '(?s)^([0-9]{5})[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+(.*)$') THEN regexp_extract(m, '(?s)^([0-9]{5})[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+(.*)$', 1) END AS CP,
    CASE WHEN regexp_full_match(p, '[+-]?[0-9]+') THEN TRY_CAST(p AS INTEGER) END AS Periodo,
    CASE WHEN regexp_full_match(t, '\.+') THEN NULL WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t AS DOUBLE) END AS total,
    d AS distritos,
    s AS secciones,
    t AS text
  FROM (
    SELECT CASE WHEN municipios IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE municipios END AS m, CASE WHEN periodo IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE periodo END AS p, CASE WHEN total IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE total END AS t,
           CASE WHEN distritos IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE distritos END AS d, CASE WHEN secciones IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE secciones END AS s
    FROM income_rows
  )
),
used AS (SELECT * FROM income WHERE Periodo IS NOT NULL AND Municipios IS NOT NULL AND CP IS NOT NULL AND total IS NOT NULL),
scale AS (SELECT Municipios, CP, median(total)::DOUBLE AS typical FROM used GROUP BY 1, 2)
SELECT Municipios, CP, Periodo, distritos, secciones, text AS total, total AS value, typical, total / typical AS ratio
FROM used JOIN scale USING (Municipios, CP)
WHERE typical > 0 AND (total >= 100 * typical OR total * 100 <= typical)
