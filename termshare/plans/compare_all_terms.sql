-- Terms of all lists as multiples of vpn in their fetch, as shares and ranked.
WITH latest AS (
  SELECT * FROM interest_raw
  QUALIFY row_number() OVER (
    PARTITION BY geoName, start_date, end_date
    ORDER BY batch_date DESC, vpn DESC NULLS LAST, hack DESC NULLS LAST, cyber DESC NULLS LAST, security DESC NULLS LAST, wifi DESC NULLS LAST) = 1
),
p AS (
  SELECT *, CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END AS s,
         CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END AS e
  FROM term_landing
),
newest AS (
  SELECT * FROM p WHERE term_list IS NOT NULL AND geoName IS NOT NULL AND search_term IS NOT NULL AND s <= e
  QUALIFY rank() OVER (PARTITION BY term_list, geoName, s, e ORDER BY landed_at DESC, file_id DESC) = 1
),
fetches AS (
  SELECT 0 AS later, '' AS term_list, geoName AS country, start_date, end_date,
         unnest(['vpn', 'hack', 'cyber', 'security', 'wifi']) AS search_term, unnest([vpn, hack, cyber, security, wifi]) AS interest
  FROM latest
  UNION ALL
  SELECT 1, term_list, geoName, s, e, search_term, max(interest) FROM newest GROUP BY ALL
),
linked AS (
  SELECT *, max(interest) FILTER (search_term = 'vpn') OVER (PARTITION BY later, term_list, country, start_date, end_date) AS link FROM fetches
),
best AS (
  SELECT *, interest / link AS ratio FROM linked WHERE link > 0 AND interest >= 0
  QUALIFY row_number() OVER (PARTITION BY country, start_date, end_date, search_term ORDER BY link DESC, later, term_list) = 1
)
SELECT country, start_date, end_date, search_term, ratio,
       100 * ratio / sum(ratio) OVER (PARTITION BY country, start_date, end_date) AS share,
       row_number() OVER (PARTITION BY country, start_date, end_date ORDER BY ratio DESC, search_term = 'vpn', search_term) AS rank
FROM best
