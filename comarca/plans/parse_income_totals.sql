-- Distinct raw totals with their parsed value.
SELECT total, CASE WHEN regexp_full_match(CASE WHEN total IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE total END, '\.+') THEN NULL WHEN regexp_full_match(CASE WHEN total IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE total END, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(CASE WHEN total IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE total END), '[+-]?inf(inity)?') THEN TRY_CAST(CASE WHEN total IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE total END AS DOUBLE) END AS value FROM (SELECT DISTINCT total FROM income_rows WHERE total IS NOT NULL)
