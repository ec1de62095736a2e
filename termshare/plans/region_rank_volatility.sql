-- Week-to-week rank changes per region and term.
WITH v AS (
  SELECT country, search_term, start_date, end_date, search_term_interest, rank
  FROM interest_final WHERE country IS NOT NULL AND end_date = start_date + 7
  QUALIFY row_number() OVER (
    PARTITION BY country, search_term, start_date, end_date
    ORDER BY rank ASC, search_term_interest DESC NULLS LAST) = 1
)
SELECT a.country, a.search_term, count(*) AS weeks,
       count(*) FILTER (WHERE b.rank IS NOT NULL AND b.rank <> a.rank) AS rank_changes
FROM v a LEFT JOIN v b
  ON a.country = b.country AND a.search_term = b.search_term AND b.start_date = a.start_date - 7
GROUP BY a.country, a.search_term
