-- Landed rows of the week completed last as of the newest landing.
SELECT geoName, vpn, hack, cyber, security, wifi FROM extract_landing
WHERE (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) = ((SELECT max((DATE '1970-01-01' + CAST(floor(epoch(landed_at) / 86400) AS INTEGER))) FROM extract_landing) - CAST(dayofweek((SELECT max((DATE '1970-01-01' + CAST(floor(epoch(landed_at) / 86400) AS INTEGER))) FROM extract_landing)) AS INTEGER)) - 7 AND (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) = ((SELECT max((DATE '1970-01-01' + CAST(floor(epoch(landed_at) / 86400) AS INTEGER))) FROM extract_landing) - CAST(dayofweek((SELECT max((DATE '1970-01-01' + CAST(floor(epoch(landed_at) / 86400) AS INTEGER))) FROM extract_landing)) AS INTEGER))
