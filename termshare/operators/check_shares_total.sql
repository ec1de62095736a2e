-- Staging groups whose shares do not total exactly 100 (tolerance 0).
SELECT country, start_date, end_date, sum(search_term_interest)::BIGINT AS total, count(*) AS term_rows
FROM interest_staging
GROUP BY country, start_date, end_date
HAVING sum(search_term_interest) IS NULL OR abs(sum(search_term_interest) - 100) > 0
