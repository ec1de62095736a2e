-- Weeks more than five spreads from the median of the half year before.
WITH v AS (
  SELECT country, search_term, start_date, search_term_interest FROM interest_final
  WHERE country IS NOT NULL AND end_date = start_date + 7
  QUALIFY row_number() OVER (PARTITION BY country, search_term, start_date ORDER BY rank, search_term_interest DESC NULLS LAST) = 1
),
pairs AS (
  SELECT a.*, b.search_term_interest AS earlier
  FROM v a JOIN v b ON a.country = b.country AND a.search_term = b.search_term
   AND b.start_date BETWEEN a.start_date - 182 AND a.start_date - 7
  WHERE a.search_term_interest IS NOT NULL AND b.search_term_interest IS NOT NULL
),
levels AS (
  SELECT country, search_term, start_date, median(earlier) AS level FROM pairs GROUP BY ALL HAVING count(*) >= 13
),
spreads AS (
  SELECT country, search_term, start_date, search_term_interest, level, median(abs(earlier - level)) AS spread
  FROM pairs JOIN levels USING (country, search_term, start_date) GROUP BY ALL
)
SELECT *, CASE WHEN search_term_interest > level THEN 'up' ELSE 'down' END AS direction
FROM spreads WHERE abs(search_term_interest - level) > 5 * greatest(spread, 1)
