-- People who answered on three days or more, and then not for sixty days, as far as lines up to sixty days late can tell.
WITH answers AS (
  SELECT DISTINCT dni, least(answered_at, loaded_at) AS moment
  FROM contact_answers
  WHERE dni NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND loaded_at <= answered_at + INTERVAL 60 DAY
),
compared AS (SELECT *, lag(moment) OVER (PARTITION BY dni ORDER BY moment) AS before FROM answers),
numbered AS (
  SELECT *, count(*) FILTER (moment > before + INTERVAL 60 DAY) OVER (PARTITION BY dni ORDER BY moment) AS spell FROM compared
)
SELECT dni, min(moment) AS first_at, max(moment) AS last_at, count(DISTINCT moment::DATE) AS n_days
FROM numbered GROUP BY dni, spell
HAVING count(DISTINCT moment::DATE) >= 3 AND max(moment) + INTERVAL 120 DAY <= (SELECT max(moment) FROM answers)
