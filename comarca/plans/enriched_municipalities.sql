-- Income joined with crime counts by trimmed name and contact counts by postcode.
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
),
decoded AS (
  SELECT source_file, line_no,
    array_to_string(list_transform(range(octet_length(raw)),
      lambda i: chr(('0x' || substr(hex(raw), 2 * i + 1, 2))::INTEGER)), '') AS line,
    max(line_no) OVER (PARTITION BY source_file) AS n_lines
  FROM crime_report_lines
),
data AS (
  SELECT source_file, line_no, string_split(line, ';') AS f FROM decoded
  WHERE line_no > 7 AND line_no <= n_lines - 7 AND length(line) > 0
),
crime AS (
  SELECT source_file, line_no,
    regexp_replace(f[1], '^- Municipio de[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*', '') AS Municipio,
    CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS Hurtos_en_via_publica_2019,
    CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS Hurtos_en_via_publica_2020,
    CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS Robos_con_violencia_2019,
    CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS Robos_con_violencia_2020,
    CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS BIGINT) END AS Robos_en_vivienda_2019,
    CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS Robos_en_vivienda_2020,
    CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS BIGINT) END AS c1_Lesiones_leves_2019,
    CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+') THEN TRY_CAST(f[9] AS BIGINT) END AS c1_Lesiones_leves_2020,
    CASE WHEN regexp_full_match(f[10], '[+-]?[0-9]+') THEN TRY_CAST(f[10] AS BIGINT) END AS c2_Lesiones_graves_2019,
    CASE WHEN regexp_full_match(f[11], '[+-]?[0-9]+') THEN TRY_CAST(f[11] AS BIGINT) END AS c2_Lesiones_graves_2020,
    CASE WHEN regexp_full_match(f[12], '[+-]?[0-9]+') THEN TRY_CAST(f[12] AS BIGINT) END AS Danos_intencionados_2019,
    CASE WHEN regexp_full_match(f[13], '[+-]?[0-9]+') THEN TRY_CAST(f[13] AS BIGINT) END AS Danos_intencionados_2020,
    CASE WHEN regexp_full_match(f[14], '[+-]?[0-9]+') THEN TRY_CAST(f[14] AS BIGINT) END AS Estafas_en_linea_2019,
    CASE WHEN regexp_full_match(f[15], '[+-]?[0-9]+') THEN TRY_CAST(f[15] AS BIGINT) END AS Estafas_en_linea_2020,
    CASE WHEN regexp_full_match(f[16], '[+-]?[0-9]+') THEN TRY_CAST(f[16] AS BIGINT) END AS Sustraccion_de_vehiculos_2019,
    CASE WHEN regexp_full_match(f[17], '[+-]?[0-9]+') THEN TRY_CAST(f[17] AS BIGINT) END AS Sustraccion_de_vehiculos_2020,
    CASE WHEN regexp_full_match(f[18], '[+-]?[0-9]+') THEN TRY_CAST(f[18] AS BIGINT) END AS Trafico_de_sustancias_2019,
    CASE WHEN regexp_full_match(f[19], '[+-]?[0-9]+') THEN TRY_CAST(f[19] AS BIGINT) END AS Trafico_de_sustancias_2020,
    CASE WHEN regexp_full_match(f[20], '[+-]?[0-9]+') THEN TRY_CAST(f[20] AS BIGINT) END AS Amenazas_y_coacciones_2019,
    CASE WHEN regexp_full_match(f[21], '[+-]?[0-9]+') THEN TRY_CAST(f[21] AS BIGINT) END AS Amenazas_y_coacciones_2020,
    CASE WHEN regexp_full_match(f[22], '[+-]?[0-9]+') THEN TRY_CAST(f[22] AS BIGINT) END AS Allanamiento_de_morada_2019,
    CASE WHEN regexp_full_match(f[23], '[+-]?[0-9]+') THEN TRY_CAST(f[23] AS BIGINT) END AS Allanamiento_de_morada_2020,
    CASE WHEN regexp_full_match(f[24], '[+-]?[0-9]+') THEN TRY_CAST(f[24] AS BIGINT) END AS Vandalismo_urbano_2019,
    CASE WHEN regexp_full_match(f[25], '[+-]?[0-9]+') THEN TRY_CAST(f[25] AS BIGINT) END AS Vandalismo_urbano_2020,
    CASE WHEN regexp_full_match(f[26], '[+-]?[0-9]+') THEN TRY_CAST(f[26] AS BIGINT) END AS Infracciones_de_trafico_2019,
    CASE WHEN regexp_full_match(f[27], '[+-]?[0-9]+') THEN TRY_CAST(f[27] AS BIGINT) END AS Infracciones_de_trafico_2020,
    CASE WHEN regexp_full_match(f[28], '[+-]?[0-9]+') THEN TRY_CAST(f[28] AS BIGINT) END AS Otras_infracciones_2019,
    CASE WHEN regexp_full_match(f[29], '[+-]?[0-9]+') THEN TRY_CAST(f[29] AS BIGINT) END AS Otras_infracciones_2020,
    CASE WHEN regexp_full_match(f[30], '[+-]?[0-9]+') THEN TRY_CAST(f[30] AS BIGINT) END AS TOTAL_INFRACCIONES_PENALES_2019,
    CASE WHEN regexp_full_match(f[31], '[+-]?[0-9]+') THEN TRY_CAST(f[31] AS BIGINT) END AS TOTAL_INFRACCIONES_PENALES_2020
  FROM data
)
SELECT i.Municipios, i.CP, i.Periodo, i.total_imputed, regexp_replace(i.Municipios, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS Municipio,
  c.Hurtos_en_via_publica_2019, c.Hurtos_en_via_publica_2020, c.Robos_con_violencia_2019, c.Robos_con_violencia_2020, c.Robos_en_vivienda_2019, c.Robos_en_vivienda_2020, c.c1_Lesiones_leves_2019, c.c1_Lesiones_leves_2020, c.c2_Lesiones_graves_2019, c.c2_Lesiones_graves_2020, c.Danos_intencionados_2019, c.Danos_intencionados_2020, c.Estafas_en_linea_2019, c.Estafas_en_linea_2020, c.Sustraccion_de_vehiculos_2019, c.Sustraccion_de_vehiculos_2020, c.Trafico_de_sustancias_2019, c.Trafico_de_sustancias_2020, c.Amenazas_y_coacciones_2019, c.Amenazas_y_coacciones_2020, c.Allanamiento_de_morada_2019, c.Allanamiento_de_morada_2020, c.Vandalismo_urbano_2019, c.Vandalismo_urbano_2020, c.Infracciones_de_trafico_2019, c.Infracciones_de_trafico_2020, c.Otras_infracciones_2019, c.Otras_infracciones_2020, c.TOTAL_INFRACCIONES_PENALES_2019, c.TOTAL_INFRACCIONES_PENALES_2020,
  k.total_DNIs, k.Alarma, k.Chalet, k.Duplex, k.Estudio, k.Piso, k.Seguro_hogar, k.Atico
FROM income_summary i
JOIN crime c ON regexp_replace(i.Municipios, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = regexp_replace(c.Municipio, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')
LEFT JOIN contact_summary k ON k.CP = regexp_replace(i.CP, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')
