-- Week-to-week rank transitions per term over all regions.
WITH v AS (
  SELECT country, search_term, start_date, end_date, search_term_interest, rank
  FROM interest_final WHERE country IS NOT NULL AND end_date = start_date + 7
  QUALIFY row_number() OVER (
    PARTITION BY country, search_term, start_date, end_date
    ORDER BY rank ASC, search_term_interest DESC NULLS LAST) = 1
)
SELECT a.search_term, b.rank AS previous_rank, a.rank, count(*) AS transitions
FROM v a JOIN v b
  ON a.country = b.country AND a.search_term = b.search_term AND b.start_date = a.start_date - 7
GROUP BY a.search_term, b.rank, a.rank
