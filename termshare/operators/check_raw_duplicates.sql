-- The raw duplicate check alone.
WITH r AS (SELECT count(*) AS n FROM (SELECT 1 FROM interest_raw GROUP BY geoName, start_date, end_date HAVING count(*) > 1))
SELECT 'raw' AS "check", n = 0 AS passed, n AS duplicate_groups FROM r
