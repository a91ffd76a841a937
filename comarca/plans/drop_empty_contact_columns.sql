-- Contact export with tokens nulled, without its all-empty column.
SELECT source_file, line_no, CASE WHEN session_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE session_id END AS session_id, CASE WHEN dni IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE dni END AS dni, CASE WHEN cp IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE cp END AS cp,
  CASE WHEN funnel_q IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE funnel_q END AS funnel_q, answered_at, loaded_at, CASE WHEN notes IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE notes END AS notes
FROM contact_answers
