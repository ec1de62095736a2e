-- Searches for a tracked term beside the latest interest fetched by that day.
WITH s AS (
  SELECT DISTINCT search_id, geo_name, lower(trim(query_text, ' ')) AS search_term,
         DATE '1970-01-01' + CAST(floor(epoch(searched_at) / 86400) AS INTEGER) AS search_date
  FROM search_log
  WHERE geo_name IS NOT NULL AND lower(trim(query_text, ' ')) IN ('vpn', 'hack', 'cyber', 'security', 'wifi')
),
known AS (
  SELECT d.geo_name, d.search_date, r.*
  FROM (SELECT DISTINCT geo_name, search_date FROM s) d
  JOIN interest_raw r ON r.geoName = d.geo_name AND r.batch_date <= d.search_date
  QUALIFY row_number() OVER (
    PARTITION BY d.geo_name, d.search_date
    ORDER BY end_date DESC, start_date DESC, batch_date DESC,
             vpn DESC NULLS LAST, hack DESC NULLS LAST, cyber DESC NULLS LAST, security DESC NULLS LAST, wifi DESC NULLS LAST) = 1
)
SELECT search_id, s.geo_name, search_term, s.search_date,
       CASE search_term WHEN 'vpn' THEN vpn WHEN 'hack' THEN hack WHEN 'cyber' THEN cyber WHEN 'security' THEN security ELSE wifi END AS known_interest,
       start_date, end_date, batch_date
FROM s LEFT JOIN known k ON k.geo_name = s.geo_name AND k.search_date = s.search_date
