-- Each term's percentage share by region, month, year and over the whole log.
WITH counted AS (
  SELECT DISTINCT search_id, geo_name, lower(trim(query_text)) AS term, (DATE '1970-01-01' + CAST(floor(epoch(searched_at) / 86400) AS INTEGER)) AS day
  FROM search_log
  WHERE geo_name IS NOT NULL AND lower(trim(query_text)) IN ('vpn', 'hack', 'cyber', 'security', 'wifi')
),
dated AS (SELECT geo_name, date_trunc('month', day)::DATE AS month, year(day)::INTEGER AS year, term FROM counted),
g AS (
  SELECT geo_name, month, year, count(*) AS total,
    count(*) FILTER (WHERE term = 'vpn') AS n_vpn, count(*) FILTER (WHERE term = 'hack') AS n_hack,
    count(*) FILTER (WHERE term = 'cyber') AS n_cyber, count(*) FILTER (WHERE term = 'security') AS n_security,
    count(*) FILTER (WHERE term = 'wifi') AS n_wifi
  FROM dated GROUP BY GROUPING SETS ((geo_name), (month), (year), ())
)
SELECT CASE WHEN geo_name IS NOT NULL THEN 'region' WHEN month IS NOT NULL THEN 'month' WHEN year IS NOT NULL THEN 'year' ELSE 'all' END AS level,
  geo_name, month, year, total AS searches,
  (200 * n_vpn + total) // (2 * total) AS vpn, (200 * n_hack + total) // (2 * total) AS hack, (200 * n_cyber + total) // (2 * total) AS cyber,
  (200 * n_security + total) // (2 * total) AS security, (200 * n_wifi + total) // (2 * total) AS wifi
FROM g WHERE total > 0
