-- Rows with a missing or placeholder region, per table and value.
WITH regions AS (
  SELECT 'interest_raw' AS table_name, geoName AS region FROM interest_raw
  UNION ALL SELECT 'extract_landing', geoName FROM extract_landing
  UNION ALL SELECT 'interest_staging', country FROM interest_staging
  UNION ALL SELECT 'interest_final', country FROM interest_final
  UNION ALL SELECT 'search_log', geo_name FROM search_log
)
SELECT table_name, region, count(*) AS rows FROM regions
WHERE region IS NULL OR trim(region) IN ('', 'nan', 'None')
GROUP BY table_name, region
