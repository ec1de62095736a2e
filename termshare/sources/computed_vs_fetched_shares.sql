-- Fetched shares beside shares computed from the log, per key and term.
WITH latest AS (
  SELECT * FROM interest_raw
  QUALIFY row_number() OVER (
    PARTITION BY geoName, start_date, end_date
    ORDER BY batch_date DESC, vpn DESC NULLS LAST, hack DESC NULLS LAST, cyber DESC NULLS LAST,
             security DESC NULLS LAST, wifi DESC NULLS LAST) = 1
),
counted AS (
  SELECT DISTINCT search_id, geo_name, lower(trim(query_text)) AS term, (DATE '1970-01-01' + CAST(floor(epoch(searched_at) / 86400) AS INTEGER)) AS day
  FROM search_log
  WHERE geo_name IS NOT NULL AND lower(trim(query_text)) IN ('vpn', 'hack', 'cyber', 'security', 'wifi')
),
g AS (
  SELECT geo_name, (day - CAST(dayofweek(day) AS INTEGER)) AS start_date,
    count(*) FILTER (WHERE term = 'vpn') AS n_vpn, count(*) FILTER (WHERE term = 'hack') AS n_hack,
    count(*) FILTER (WHERE term = 'cyber') AS n_cyber, count(*) FILTER (WHERE term = 'security') AS n_security,
    count(*) FILTER (WHERE term = 'wifi') AS n_wifi, count(*) AS total
  FROM counted GROUP BY ALL
),
c AS (SELECT geo_name AS geoName, (200 * n_vpn + total) // (2 * total) AS vpn, (200 * n_hack + total) // (2 * total) AS hack, (200 * n_cyber + total) // (2 * total) AS cyber, (200 * n_security + total) // (2 * total) AS security, (200 * n_wifi + total) // (2 * total) AS wifi, start_date, start_date + 7 AS end_date FROM g WHERE total > 0),
j AS (
  SELECT l.geoName, l.start_date, l.end_date,
         l.vpn AS f_vpn, l.hack AS f_hack, l.cyber AS f_cyber, l.security AS f_security, l.wifi AS f_wifi,
         c.vpn AS c_vpn, c.hack AS c_hack, c.cyber AS c_cyber, c.security AS c_security, c.wifi AS c_wifi
  FROM latest l JOIN c ON l.geoName = c.geoName AND l.start_date = c.start_date AND l.end_date = c.end_date
)
SELECT geoName, start_date, end_date, 'vpn' AS search_term, f_vpn AS fetched, c_vpn AS computed, c_vpn - f_vpn AS difference FROM j
UNION ALL SELECT geoName, start_date, end_date, 'hack', f_hack, c_hack, c_hack - f_hack FROM j
UNION ALL SELECT geoName, start_date, end_date, 'cyber', f_cyber, c_cyber, c_cyber - f_cyber FROM j
UNION ALL SELECT geoName, start_date, end_date, 'security', f_security, c_security, c_security - f_security FROM j
UNION ALL SELECT geoName, start_date, end_date, 'wifi', f_wifi, c_wifi, c_wifi - f_wifi FROM j
