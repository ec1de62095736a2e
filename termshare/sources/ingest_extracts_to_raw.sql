-- Valid landed rows as raw rows, stamped with the day of the newest landing.
WITH p AS (SELECT *, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM extract_landing)
SELECT geoName, vpn, hack, cyber, security, wifi, s AS start_date, e AS end_date, (SELECT max((DATE '1970-01-01' + CAST(floor(epoch(landed_at) / 86400) AS INTEGER))) FROM extract_landing) AS batch_date
FROM p WHERE geoName IS NOT NULL AND s IS NOT NULL AND e IS NOT NULL AND s <= e
