-- Staged values that the newest raw fetch contradicts.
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
)
SELECT DISTINCT s.country, s.search_term, s.start_date, s.end_date,
       s.search_term_interest AS staging_interest, c.search_term_interest AS latest_interest
FROM interest_staging s JOIN candidates c
  ON s.country = c.country AND s.search_term = c.search_term AND s.start_date = c.start_date AND s.end_date = c.end_date
WHERE s.search_term_interest IS DISTINCT FROM c.search_term_interest
