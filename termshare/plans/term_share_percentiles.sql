-- Exact median and 90th percentile of each term's interest across regions.
WITH v AS (
  SELECT country, search_term, start_date, end_date, search_term_interest, rank
  FROM interest_final WHERE country IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY country, search_term, start_date, end_date
    ORDER BY rank ASC, search_term_interest DESC NULLS LAST) = 1
),
vals AS (
  SELECT start_date, end_date, search_term, search_term_interest AS x,
         row_number() OVER (PARTITION BY start_date, end_date, search_term ORDER BY search_term_interest) AS pos,
         count(*) OVER (PARTITION BY start_date, end_date, search_term) AS n
  FROM v WHERE search_term_interest IS NOT NULL
)
SELECT start_date, end_date, search_term, any_value(n) AS regions,
       min(x) FILTER (WHERE pos = (n + 1) // 2) AS median,
       min(x) FILTER (WHERE pos = (9 * n + 9) // 10) AS p90
FROM vals GROUP BY ALL
