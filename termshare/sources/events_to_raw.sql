-- One raw fetch computed from the log for the last week completed by the newest search.
WITH counted AS (
  SELECT DISTINCT search_id, geo_name, lower(trim(query_text)) AS term, (DATE '1970-01-01' + CAST(floor(epoch(searched_at) / 86400) AS INTEGER)) AS day
  FROM search_log
  WHERE geo_name IS NOT NULL AND lower(trim(query_text)) IN ('vpn', 'hack', 'cyber', 'security', 'wifi')
),
g AS (
  SELECT geo_name,
    count(*) FILTER (WHERE term = 'vpn') AS n_vpn, count(*) FILTER (WHERE term = 'hack') AS n_hack,
    count(*) FILTER (WHERE term = 'cyber') AS n_cyber, count(*) FILTER (WHERE term = 'security') AS n_security,
    count(*) FILTER (WHERE term = 'wifi') AS n_wifi, count(*) AS total
  FROM counted WHERE day >= ((SELECT max((DATE '1970-01-01' + CAST(floor(epoch(searched_at) / 86400) AS INTEGER))) FROM search_log) - CAST(dayofweek((SELECT max((DATE '1970-01-01' + CAST(floor(epoch(searched_at) / 86400) AS INTEGER))) FROM search_log)) AS INTEGER)) - 7 AND day < ((SELECT max((DATE '1970-01-01' + CAST(floor(epoch(searched_at) / 86400) AS INTEGER))) FROM search_log) - CAST(dayofweek((SELECT max((DATE '1970-01-01' + CAST(floor(epoch(searched_at) / 86400) AS INTEGER))) FROM search_log)) AS INTEGER))
  GROUP BY ALL
)
SELECT geo_name AS geoName, (200 * n_vpn + total) // (2 * total) AS vpn, (200 * n_hack + total) // (2 * total) AS hack, (200 * n_cyber + total) // (2 * total) AS cyber, (200 * n_security + total) // (2 * total) AS security, (200 * n_wifi + total) // (2 * total) AS wifi, ((SELECT max((DATE '1970-01-01' + CAST(floor(epoch(searched_at) / 86400) AS INTEGER))) FROM search_log) - CAST(dayofweek((SELECT max((DATE '1970-01-01' + CAST(floor(epoch(searched_at) / 86400) AS INTEGER))) FROM search_log)) AS INTEGER)) - 7 AS start_date, ((SELECT max((DATE '1970-01-01' + CAST(floor(epoch(searched_at) / 86400) AS INTEGER))) FROM search_log) - CAST(dayofweek((SELECT max((DATE '1970-01-01' + CAST(floor(epoch(searched_at) / 86400) AS INTEGER))) FROM search_log)) AS INTEGER)) AS end_date, (SELECT max((DATE '1970-01-01' + CAST(floor(epoch(searched_at) / 86400) AS INTEGER))) FROM search_log) AS batch_date
FROM g WHERE total > 0
