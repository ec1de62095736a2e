-- The staging duplicate check alone.
WITH s AS (SELECT count(*) AS n FROM (SELECT 1 FROM interest_staging GROUP BY country, search_term, start_date, end_date HAVING count(*) > 1))
SELECT 'staging' AS "check", n = 0 AS passed, n AS duplicate_groups FROM s
