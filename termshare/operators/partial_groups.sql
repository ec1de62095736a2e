-- Staging and final groups without exactly one row per term.
SELECT 'staging' AS layer, country, start_date, end_date, count(*) AS row_count, count(DISTINCT search_term) AS distinct_terms
FROM interest_staging GROUP BY country, start_date, end_date
HAVING count(*) <> 5 OR count(DISTINCT search_term) <> 5
UNION ALL
SELECT 'final', country, start_date, end_date, count(*), count(DISTINCT search_term)
FROM interest_final GROUP BY country, start_date, end_date
HAVING count(*) <> 5 OR count(DISTINCT search_term) <> 5
