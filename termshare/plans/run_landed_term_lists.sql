-- The newest fetch of every list, region and interval, ranked.
WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END AS s,
         CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END AS e
  FROM term_landing
),
newest AS (
  SELECT * FROM p WHERE term_list IS NOT NULL AND geoName IS NOT NULL AND search_term IS NOT NULL AND s <= e
  QUALIFY rank() OVER (PARTITION BY term_list, geoName, s, e ORDER BY landed_at DESC, file_id DESC) = 1
),
one AS (
  SELECT term_list, geoName AS country, search_term, max(interest) AS search_term_interest, s AS start_date, e AS end_date
  FROM newest GROUP BY ALL
)
SELECT *, row_number() OVER (
  PARTITION BY term_list, country, start_date, end_date
  ORDER BY search_term_interest DESC NULLS LAST, search_term = 'vpn', search_term) AS rank
FROM one
