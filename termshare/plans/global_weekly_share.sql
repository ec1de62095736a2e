-- Mean interest of each term across regions per interval.
WITH v AS (
  SELECT country, search_term, start_date, end_date, search_term_interest, rank
  FROM interest_final WHERE country IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY country, search_term, start_date, end_date
    ORDER BY rank ASC, search_term_interest DESC NULLS LAST) = 1
)
SELECT start_date, end_date, search_term, count(search_term_interest) AS regions, avg(search_term_interest) AS mean_interest
FROM v GROUP BY ALL
