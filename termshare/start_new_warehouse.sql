-- Final after one run for each landing day: every key as first landed, ranked.
WITH p AS (
  SELECT *, CAST(floor(epoch(landed_at) / 86400) AS INTEGER) AS day,
         CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END AS s,
         CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END AS e
  FROM extract_landing
),
first_fetch AS (
  SELECT * FROM p WHERE geoName IS NOT NULL AND s <= e
  QUALIFY row_number() OVER (
    PARTITION BY geoName, s, e
    ORDER BY day, vpn DESC NULLS LAST, hack DESC NULLS LAST, cyber DESC NULLS LAST, security DESC NULLS LAST, wifi DESC NULLS LAST) = 1
),
long AS (
  SELECT geoName AS country, unnest(['vpn', 'hack', 'cyber', 'security', 'wifi']) AS search_term,
         unnest([vpn, hack, cyber, security, wifi]) AS search_term_interest, s AS start_date, e AS end_date
  FROM first_fetch
)
SELECT *, row_number() OVER (
  PARTITION BY country, start_date, end_date
  ORDER BY search_term_interest DESC NULLS LAST, search_term = 'vpn', search_term) AS rank
FROM long
