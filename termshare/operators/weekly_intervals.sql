-- Completed Sunday-to-Sunday weeks from the earliest raw interval to the newest landing.
WITH lo AS (SELECT min(start_date) AS d FROM interest_raw),
first_sunday AS (SELECT d + CAST((7 - dayofweek(d)) % 7 AS INTEGER) AS s FROM lo)
SELECT CAST(unnest(generate_series(CAST(s AS TIMESTAMP), CAST(((SELECT max((DATE '1970-01-01' + CAST(floor(epoch(landed_at) / 86400) AS INTEGER))) FROM extract_landing) - CAST(dayofweek((SELECT max((DATE '1970-01-01' + CAST(floor(epoch(landed_at) / 86400) AS INTEGER))) FROM extract_landing)) AS INTEGER)) - 7 AS TIMESTAMP), INTERVAL 7 DAY)) AS DATE) AS start_date,
       CAST(unnest(generate_series(CAST(s AS TIMESTAMP), CAST(((SELECT max((DATE '1970-01-01' + CAST(floor(epoch(landed_at) / 86400) AS INTEGER))) FROM extract_landing) - CAST(dayofweek((SELECT max((DATE '1970-01-01' + CAST(floor(epoch(landed_at) / 86400) AS INTEGER))) FROM extract_landing)) AS INTEGER)) - 7 AS TIMESTAMP), INTERVAL 7 DAY)) AS DATE) + 7 AS end_date
FROM first_sunday
