-- Final keys stored with more than one rank.
SELECT country, search_term, start_date, end_date, count(DISTINCT rank) AS ranks,
       min(rank) AS min_rank, max(rank) AS max_rank, count(*) AS row_count
FROM interest_final GROUP BY country, search_term, start_date, end_date
HAVING count(DISTINCT rank) > 1
