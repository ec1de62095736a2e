-- Final keys whose interest or rank a rebuild from raw would change.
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
  SELECT country, search_term, search_term_interest, start_date, end_date, row_number() OVER (
      PARTITION BY country, start_date, end_date
      ORDER BY search_term_interest DESC NULLS LAST, (search_term = 'vpn') ASC, search_term ASC) AS rank FROM candidates
)
SELECT DISTINCT f.country, f.search_term, f.start_date, f.end_date,
       f.search_term_interest AS final_interest, f.rank AS final_rank,
       r.search_term_interest AS rebuilt_interest, r.rank AS rebuilt_rank
FROM interest_final f JOIN rebuilt r
  ON f.country = r.country AND f.search_term = r.search_term AND f.start_date = r.start_date AND f.end_date = r.end_date
WHERE f.search_term_interest IS DISTINCT FROM r.search_term_interest OR f.rank <> r.rank
