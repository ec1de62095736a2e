-- Landed rows of completed weeks since 2020-01-01 that raw lacks, stamped with the newest landing day.
WITH cal AS (
  SELECT CAST(unnest(generate_series(TIMESTAMP '2020-01-05', CAST(((SELECT max((DATE '1970-01-01' + CAST(floor(epoch(landed_at) / 86400) AS INTEGER))) FROM extract_landing) - CAST(dayofweek((SELECT max((DATE '1970-01-01' + CAST(floor(epoch(landed_at) / 86400) AS INTEGER))) FROM extract_landing)) AS INTEGER)) - 7 AS TIMESTAMP), INTERVAL 7 DAY)) AS DATE) AS start_date
),
missing AS (
  SELECT start_date, start_date + 7 AS end_date FROM cal c
  WHERE NOT EXISTS (SELECT 1 FROM interest_raw r WHERE r.start_date = c.start_date AND r.end_date = c.start_date + 7)
),
p AS (SELECT *, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM extract_landing)
SELECT geoName, vpn, hack, cyber, security, wifi, s AS start_date, e AS end_date, (SELECT max((DATE '1970-01-01' + CAST(floor(epoch(landed_at) / 86400) AS INTEGER))) FROM extract_landing) AS batch_date
FROM p JOIN missing m ON p.s = m.start_date AND p.e = m.end_date
WHERE geoName IS NOT NULL
