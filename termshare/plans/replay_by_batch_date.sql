-- Staging as weekly runs leave it: each key from its earliest fetch.
WITH first_fetch AS (
  SELECT * FROM interest_raw
  QUALIFY row_number() OVER (
    PARTITION BY geoName, start_date, end_date
    ORDER BY batch_date ASC, vpn DESC NULLS LAST, hack DESC NULLS LAST, cyber DESC NULLS LAST,
             security DESC NULLS LAST, wifi DESC NULLS LAST) = 1
)
SELECT geoName AS country, 'vpn' AS search_term, vpn AS search_term_interest, start_date, end_date FROM first_fetch
UNION ALL SELECT geoName, 'hack', hack, start_date, end_date FROM first_fetch
UNION ALL SELECT geoName, 'cyber', cyber, start_date, end_date FROM first_fetch
UNION ALL SELECT geoName, 'security', security, start_date, end_date FROM first_fetch
UNION ALL SELECT geoName, 'wifi', wifi, start_date, end_date FROM first_fetch
