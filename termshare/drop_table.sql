-- Dropping the raw layer, which exists.
SELECT 'raw' AS layer, (SELECT count(*) >= 0 FROM interest_raw) AS existed
