-- The final table of the terms vpn, wifi, proxy and router, from the search log.
WITH counted AS (
  SELECT DISTINCT search_id, geo_name AS country, lower(trim(query_text)) AS search_term,
         DATE '1970-01-01' + CAST(floor(epoch(searched_at) / 86400) AS INTEGER) AS day
  FROM search_log WHERE geo_name IS NOT NULL AND lower(trim(query_text)) IN ('vpn', 'wifi', 'proxy', 'router')
),
weeks AS (SELECT country, day - CAST(dayofweek(day) AS INTEGER) AS start_date, search_term FROM counted),
totals AS (SELECT country, start_date, count(*) AS total FROM weeks GROUP BY ALL),
terms AS (SELECT country, start_date, total, unnest(['vpn', 'wifi', 'proxy', 'router']) AS search_term FROM totals),
shares AS (
  SELECT country, search_term, start_date, (200 * count(w.search_term) + total) // (2 * total) AS search_term_interest
  FROM terms LEFT JOIN weeks w USING (country, start_date, search_term) GROUP BY country, search_term, start_date, total
)
SELECT country, search_term, search_term_interest, start_date, start_date + 7 AS end_date,
       row_number() OVER (PARTITION BY country, start_date ORDER BY search_term_interest DESC, search_term = 'vpn', search_term) AS rank
FROM shares
