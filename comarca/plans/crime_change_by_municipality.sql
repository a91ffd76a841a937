-- Change per trimmed municipality name and category between 2019 and 2020.
WITH decoded AS (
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
),
long AS (
  SELECT c.source_file, c.line_no, c.Municipio, u.category, u.year, u.n_offences
  FROM crime c, LATERAL (VALUES
      ('Hurtos_en_vía_pública', 2019, Hurtos_en_via_publica_2019),
      ('Hurtos_en_vía_pública', 2020, Hurtos_en_via_publica_2020),
      ('Robos_con_violencia', 2019, Robos_con_violencia_2019),
      ('Robos_con_violencia', 2020, Robos_con_violencia_2020),
      ('Robos_en_vivienda', 2019, Robos_en_vivienda_2019),
      ('Robos_en_vivienda', 2020, Robos_en_vivienda_2020),
      ('1.-Lesiones_leves', 2019, c1_Lesiones_leves_2019),
      ('1.-Lesiones_leves', 2020, c1_Lesiones_leves_2020),
      ('2.-Lesiones_graves', 2019, c2_Lesiones_graves_2019),
      ('2.-Lesiones_graves', 2020, c2_Lesiones_graves_2020),
      ('Daños_intencionados', 2019, Danos_intencionados_2019),
      ('Daños_intencionados', 2020, Danos_intencionados_2020),
      ('Estafas_en_línea', 2019, Estafas_en_linea_2019),
      ('Estafas_en_línea', 2020, Estafas_en_linea_2020),
      ('Sustracción_de_vehículos', 2019, Sustraccion_de_vehiculos_2019),
      ('Sustracción_de_vehículos', 2020, Sustraccion_de_vehiculos_2020),
      ('Tráfico_de_sustancias', 2019, Trafico_de_sustancias_2019),
      ('Tráfico_de_sustancias', 2020, Trafico_de_sustancias_2020),
      ('Amenazas_y_coacciones', 2019, Amenazas_y_coacciones_2019),
      ('Amenazas_y_coacciones', 2020, Amenazas_y_coacciones_2020),
      ('Allanamiento_de_morada', 2019, Allanamiento_de_morada_2019),
      ('Allanamiento_de_morada', 2020, Allanamiento_de_morada_2020),
      ('Vandalismo_urbano', 2019, Vandalismo_urbano_2019),
      ('Vandalismo_urbano', 2020, Vandalismo_urbano_2020),
      ('Infracciones_de_tráfico', 2019, Infracciones_de_trafico_2019),
      ('Infracciones_de_tráfico', 2020, Infracciones_de_trafico_2020),
      ('Otras_infracciones', 2019, Otras_infracciones_2019),
      ('Otras_infracciones', 2020, Otras_infracciones_2020),
      ('TOTAL_INFRACCIONES_PENALES', 2019, TOTAL_INFRACCIONES_PENALES_2019),
      ('TOTAL_INFRACCIONES_PENALES', 2020, TOTAL_INFRACCIONES_PENALES_2020)
  ) AS u(category, year, n_offences)
),
per AS (
  SELECT regexp_replace(Municipio, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS Municipio, category,
    sum(n_offences) FILTER (WHERE year = 2019) AS c2019,
    sum(n_offences) FILTER (WHERE year = 2020) AS c2020
  FROM long WHERE regexp_replace(Municipio, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> 'REGIÓN' GROUP BY 1, 2
)
SELECT Municipio, category, CAST(c2019 AS BIGINT) AS c2019, CAST(c2020 AS BIGINT) AS c2020,
  CAST(c2020 - c2019 AS BIGINT) AS change,
  CASE WHEN c2019 <> 0 THEN 100.0 * (c2020 - c2019) / c2019 END AS pct_change
FROM per
