-- Rank in the week before and the move, per region, term and week.
WITH v AS (
  SELECT country, search_term, start_date, end_date, search_term_interest, rank
  FROM interest_final WHERE country IS NOT NULL AND end_date = start_date + 7
  QUALIFY row_number() OVER (
    PARTITION BY country, search_term, start_date, end_date
    ORDER BY rank ASC, search_term_interest DESC NULLS LAST) = 1
)
SELECT a.country, a.search_term, a.start_date, a.rank, b.rank AS previous_rank, b.rank - a.rank AS rank_change
FROM v a LEFT JOIN v b
  ON a.country = b.country AND a.search_term = b.search_term AND b.start_date = a.start_date - 7
