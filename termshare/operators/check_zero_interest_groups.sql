-- Staging groups with some value and no non-zero value.
SELECT country, start_date, end_date, count(*) AS term_rows,
       count(*) FILTER (WHERE search_term_interest = 0) AS zero_rows
FROM interest_staging
GROUP BY country, start_date, end_date
HAVING count(search_term_interest) > 0 AND count(*) FILTER (WHERE search_term_interest <> 0) = 0
