-- Duplicate checks after one run of the week completed last as of the newest landing.
WITH p AS (SELECT *, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM extract_landing),
raw_after AS (
  SELECT geoName, vpn, hack, cyber, security, wifi, start_date, end_date, batch_date FROM interest_raw
  UNION ALL
  SELECT geoName, vpn, hack, cyber, security, wifi, s, e, (SELECT max((DATE '1970-01-01' + CAST(floor(epoch(landed_at) / 86400) AS INTEGER))) FROM extract_landing) FROM p
  WHERE geoName IS NOT NULL AND s = ((SELECT max((DATE '1970-01-01' + CAST(floor(epoch(landed_at) / 86400) AS INTEGER))) FROM extract_landing) - CAST(dayofweek((SELECT max((DATE '1970-01-01' + CAST(floor(epoch(landed_at) / 86400) AS INTEGER))) FROM extract_landing)) AS INTEGER)) - 7 AND e = ((SELECT max((DATE '1970-01-01' + CAST(floor(epoch(landed_at) / 86400) AS INTEGER))) FROM extract_landing) - CAST(dayofweek((SELECT max((DATE '1970-01-01' + CAST(floor(epoch(landed_at) / 86400) AS INTEGER))) FROM extract_landing)) AS INTEGER))
),
latest AS (
  SELECT * FROM raw_after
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
),
staging_after AS (
  SELECT * FROM interest_staging
  UNION ALL
  SELECT c.* FROM candidates c WHERE NOT EXISTS (
    SELECT 1 FROM interest_staging s WHERE s.country = c.country AND s.search_term = c.search_term
      AND s.start_date = c.start_date AND s.end_date = c.end_date)
),
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY country, start_date, end_date
      ORDER BY search_term_interest DESC NULLS LAST, (search_term = 'vpn') ASC, search_term ASC) AS rank
  FROM staging_after
),
final_after AS (
  SELECT * FROM interest_final
  UNION ALL
  SELECT r.* FROM ranked r WHERE NOT EXISTS (
    SELECT 1 FROM interest_final f WHERE f.country = r.country AND f.search_term = r.search_term
      AND f.start_date = r.start_date AND f.end_date = r.end_date)
),
r AS (SELECT count(*) AS n FROM (SELECT 1 FROM raw_after GROUP BY geoName, start_date, end_date HAVING count(*) > 1)),
s AS (SELECT count(*) AS n FROM (SELECT 1 FROM staging_after GROUP BY country, search_term, start_date, end_date HAVING count(*) > 1)),
f AS (SELECT count(*) AS n FROM (SELECT 1 FROM final_after GROUP BY country, search_term, start_date, end_date, rank HAVING count(*) > 1))
SELECT 'raw' AS "check", n = 0 AS passed, n AS duplicate_groups FROM r
UNION ALL SELECT 'staging', n = 0, n FROM s
UNION ALL SELECT 'final', n = 0, n FROM f
