-- Change of the imputed median income per municipality and code, 2019 to 2020.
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
per AS (
  SELECT Municipios, CP,
    max(total_imputed) FILTER (WHERE Periodo = 2019) AS income_2019,
    max(total_imputed) FILTER (WHERE Periodo = 2020) AS income_2020
  FROM income_summary GROUP BY 1, 2
)
SELECT Municipios, CP, income_2019, income_2020, income_2020 - income_2019 AS change,
  CASE WHEN income_2019 <> 0 THEN 100.0 * (income_2020 - income_2019) / income_2019 END AS pct_change
FROM per
