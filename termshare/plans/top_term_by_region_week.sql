-- Leading term of every region and interval in final.
SELECT country, start_date, end_date, search_term AS top_term, search_term_interest AS top_interest, rank AS top_rank
FROM interest_final WHERE country IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY country, start_date, end_date
  ORDER BY rank ASC, search_term_interest DESC NULLS LAST, search_term ASC) = 1
