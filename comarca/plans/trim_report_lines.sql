-- Header and data lines of every report without preamble, footer and blank lines.
WITH decoded AS (
  SELECT source_file, line_no,
    array_to_string(list_transform(range(octet_length(raw)),
      lambda i: chr(('0x' || substr(hex(raw), 2 * i + 1, 2))::INTEGER)), '') AS line,
    max(line_no) OVER (PARTITION BY source_file) AS n_lines
  FROM crime_report_lines
)
SELECT source_file, line_no, line FROM decoded
WHERE line_no > 5 AND line_no <= n_lines - 7 AND length(line) > 0
