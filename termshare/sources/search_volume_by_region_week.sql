-- Searches, tracked-term searches and signed-in users per region and week.
WITH d AS (
  SELECT DISTINCT search_id, geo_name, user_id, lower(trim(query_text)) IN ('vpn', 'hack', 'cyber', 'security', 'wifi') AS matched,
         ((DATE '1970-01-01' + CAST(floor(epoch(searched_at) / 86400) AS INTEGER)) - CAST(dayofweek((DATE '1970-01-01' + CAST(floor(epoch(searched_at) / 86400) AS INTEGER))) AS INTEGER)) AS start_date
  FROM search_log WHERE geo_name IS NOT NULL
)
SELECT geo_name, start_date, start_date + 7 AS end_date, count(*) AS searches,
       count(*) FILTER (WHERE matched) AS matching, count(DISTINCT user_id) AS users
FROM d GROUP BY geo_name, start_date
