-- Export lines present more than once, and whether all copies are equal.
SELECT source_file, line_no, count(*) AS n_copies,
  count(DISTINCT (session_id, dni, cp, funnel_q, answered_at, loaded_at, notes, vacia)) = 1 AS identical
FROM contact_answers GROUP BY 1, 2 HAVING count(*) >= 2
