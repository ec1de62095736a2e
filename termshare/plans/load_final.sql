-- Final rows a load inserts: all staging rows ranked, keys final lacks.
WITH ranked AS (
  SELECT country, search_term, search_term_interest, start_date, end_date,
         row_number() OVER (
      PARTITION BY country, start_date, end_date
      ORDER BY search_term_interest DESC NULLS LAST, (search_term = 'vpn') ASC, search_term ASC) AS rank
  FROM interest_staging
)
SELECT r.* FROM ranked r
WHERE NOT EXISTS (
  SELECT 1 FROM interest_final f
  WHERE f.country = r.country AND f.search_term = r.search_term
    AND f.start_date = r.start_date AND f.end_date = r.end_date)
