-- The final duplicate check alone, grouped by rank too.
WITH f AS (SELECT count(*) AS n FROM (SELECT 1 FROM interest_final GROUP BY country, search_term, start_date, end_date, rank HAVING count(*) > 1))
SELECT 'final' AS "check", n = 0 AS passed, n AS duplicate_groups FROM f
