-- Distinct district and section labels with their trailing number.
WITH labels AS (
  SELECT DISTINCT 'distrito' AS kind, CASE WHEN distritos IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE distritos END AS label FROM income_rows
  UNION
  SELECT DISTINCT 'sección' AS kind, CASE WHEN secciones IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE secciones END AS label FROM income_rows
)
SELECT kind, label,
  CASE WHEN regexp_matches(label, kind || '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([0-9]+)$') THEN regexp_extract(label, kind || '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([0-9]+)$', 1) END AS code
FROM labels WHERE label IS NOT NULL
