-- Four-week trailing mean of each term's interest per region.
WITH v AS (
  SELECT country, search_term, start_date, end_date, search_term_interest, rank
  FROM interest_final WHERE country IS NOT NULL AND end_date = start_date + 7
  QUALIFY row_number() OVER (
    PARTITION BY country, search_term, start_date, end_date
    ORDER BY rank ASC, search_term_interest DESC NULLS LAST) = 1
)
SELECT a.country, a.search_term, a.start_date, avg(b.search_term_interest) AS avg_4w, count(b.search_term_interest) AS weeks_used
FROM v a JOIN v b
  ON a.country = b.country AND a.search_term = b.search_term
 AND b.start_date BETWEEN a.start_date - 21 AND a.start_date
GROUP BY a.country, a.search_term, a.start_date
