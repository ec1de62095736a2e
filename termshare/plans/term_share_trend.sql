-- Least-squares weekly slope of each term's interest per region.
WITH v AS (
  SELECT country, search_term, start_date, end_date, search_term_interest, rank
  FROM interest_final WHERE country IS NOT NULL AND end_date = start_date + 7
  QUALIFY row_number() OVER (
    PARTITION BY country, search_term, start_date, end_date
    ORDER BY rank ASC, search_term_interest DESC NULLS LAST) = 1
)
SELECT country, search_term, count(search_term_interest) AS weeks, min(start_date) AS first_week, max(start_date) AS last_week,
       round(regr_slope(search_term_interest::DOUBLE, (start_date - DATE '1970-01-01')::DOUBLE / 7), 6) AS slope_per_week
FROM v GROUP BY country, search_term
