-- Landed files delivered more than once.
WITH d AS (
  SELECT file_id, count(*) AS rows, count(DISTINCT (geoName, vpn, hack, cyber, security, wifi, start_date, end_date, landed_at)) AS distinct_rows
  FROM extract_landing GROUP BY file_id
)
SELECT file_id, rows, distinct_rows, rows // distinct_rows AS copies FROM d WHERE rows > distinct_rows
