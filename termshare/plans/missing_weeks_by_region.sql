-- Weeks absent for a region between its first and last loaded week.
WITH weekly AS (
  SELECT DISTINCT geoName, start_date FROM interest_raw
  WHERE dayofweek(start_date) = 0 AND end_date = start_date + 7
),
span AS (SELECT geoName, min(start_date) AS lo, max(start_date) AS hi FROM weekly GROUP BY geoName),
expected AS (
  SELECT geoName, CAST(unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 7 DAY)) AS DATE) AS start_date
  FROM span
)
SELECT e.geoName, e.start_date, e.start_date + 7 AS end_date FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM weekly w WHERE w.geoName = e.geoName AND w.start_date = e.start_date)
