-- The three layer duplicate checks.
WITH r AS (SELECT count(*) AS n FROM (SELECT 1 FROM interest_raw GROUP BY geoName, start_date, end_date HAVING count(*) > 1)),
s AS (SELECT count(*) AS n FROM (SELECT 1 FROM interest_staging GROUP BY country, search_term, start_date, end_date HAVING count(*) > 1)),
f AS (SELECT count(*) AS n FROM (SELECT 1 FROM interest_final GROUP BY country, search_term, start_date, end_date, rank HAVING count(*) > 1))
SELECT 'raw' AS "check", n = 0 AS passed, n AS duplicate_groups FROM r
UNION ALL SELECT 'staging', n = 0, n FROM s
UNION ALL SELECT 'final', n = 0, n FROM f
