-- Median reported income per municipality, district code and year.
WITH income AS (
  SELECT
    CASE WHEN regexp_matches(m, '(?s)^([0-9]{5})[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+(.*)$') THEN regexp_extract(m, '(?s)^([0-9]{5})[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+(.*)$', 2) END AS Municipios,
    CASE WHEN regexp_matches(m, '(?s)^([0-9]{5})[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+(.*)$') THEN regexp_extract(m, '(?s)^([0-9]{5})[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+(.*)$', 1) END AS CP,
    CASE WHEN regexp_full_match(p, '[+-]?[0-9]+') THEN TRY_CAST(p AS INTEGER) END AS Periodo,
    CASE WHEN regexp_full_match(t, '\.+') THEN NULL WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(t), '[+-]?inf(inity)?') THEN TRY_CAST(t AS DOUBLE) END AS total,
    d AS distritos,
    s AS secciones
  FROM (
    SELECT CASE WHEN municipios IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE municipios END AS m, CASE WHEN periodo IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE periodo END AS p, CASE WHEN total IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE total END AS t,
           CASE WHEN distritos IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE distritos END AS d, CASE WHEN secciones IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE secciones END AS s
    FROM income_rows
  )
),
rows AS (
  SELECT *, CASE WHEN regexp_matches(distritos, 'distrito[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([0-9]+)$')
                 THEN regexp_extract(distritos, 'distrito[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([0-9]+)$', 1) END AS district
  FROM income WHERE Periodo IN (2019, 2020)
)
SELECT Municipios, CP, district, Periodo, count(*) AS n_rows, count(total) AS n_values, median(total)::DOUBLE AS median_total
FROM rows WHERE Municipios IS NOT NULL AND CP IS NOT NULL AND district IS NOT NULL GROUP BY 1, 2, 3, 4
