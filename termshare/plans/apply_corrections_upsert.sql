-- Rebuilt rows of the staging groups whose (term, interest) multiset differs from the rebuild.
WITH latest AS (
  SELECT * FROM interest_raw
  QUALIFY row_number() OVER (
    PARTITION BY geoName, start_date, end_date
    ORDER BY batch_date DESC, vpn DESC NULLS LAST, hack DESC NULLS LAST, cyber DESC NULLS LAST,
             security DESC NULLS LAST, wifi DESC NULLS LAST) = 1
),
candidates AS (
  SELECT geoName AS country, 'vpn' AS search_term, vpn AS search_term_interest, start_date, end_date FROM latest
  UNION ALL SELECT geoName, 'hack', hack, start_date, end_date FROM latest
  UNION ALL SELECT geoName, 'cyber', cyber, start_date, end_date FROM latest
  UNION ALL SELECT geoName, 'security', security, start_date, end_date FROM latest
  UNION ALL SELECT geoName, 'wifi', wifi, start_date, end_date FROM latest
),
rebuilt AS (
  SELECT country, search_term, search_term_interest, start_date, end_date,
         row_number() OVER (
      PARTITION BY country, start_date, end_date
      ORDER BY search_term_interest DESC NULLS LAST, (search_term = 'vpn') ASC, search_term ASC) AS rank
  FROM candidates
),
s_pairs AS (
  SELECT country, start_date, end_date, search_term, search_term_interest, count(*) AS n
  FROM interest_staging WHERE country IS NOT NULL
  GROUP BY ALL
),
r_pairs AS (
  SELECT country, start_date, end_date, search_term, search_term_interest, count(*) AS n
  FROM rebuilt GROUP BY ALL
),
differing AS (
  SELECT DISTINCT coalesce(s.country, r.country) AS country,
         coalesce(s.start_date, r.start_date) AS start_date,
         coalesce(s.end_date, r.end_date) AS end_date
  FROM s_pairs s FULL OUTER JOIN r_pairs r
    ON s.country = r.country AND s.start_date = r.start_date AND s.end_date = r.end_date
   AND s.search_term IS NOT DISTINCT FROM r.search_term
   AND s.search_term_interest IS NOT DISTINCT FROM r.search_term_interest
  WHERE coalesce(s.n, 0) <> coalesce(r.n, 0)
),
targets AS (
  SELECT * FROM differing d
  WHERE EXISTS (SELECT 1 FROM interest_staging s WHERE s.country = d.country AND s.start_date = d.start_date AND s.end_date = d.end_date)
    AND EXISTS (SELECT 1 FROM rebuilt r WHERE r.country = d.country AND r.start_date = d.start_date AND r.end_date = d.end_date)
)
SELECT r.* FROM rebuilt r
JOIN targets t ON r.country = t.country AND r.start_date = t.start_date AND r.end_date = t.end_date
