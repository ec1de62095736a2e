-- Existing layer tables are left as they are: none is created.
SELECT 'raw' AS layer, false AS created, (SELECT count(*) FROM interest_raw) AS row_count
UNION ALL SELECT 'staging', false, (SELECT count(*) FROM interest_staging)
UNION ALL SELECT 'final', false, (SELECT count(*) FROM interest_final)
