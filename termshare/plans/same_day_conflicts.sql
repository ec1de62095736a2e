-- Raw keys whose newest batch date holds more than one tuple of values.
WITH newest AS (
  SELECT * FROM interest_raw
  QUALIFY batch_date = max(batch_date) OVER (PARTITION BY geoName, start_date, end_date)
)
SELECT geoName, start_date, end_date, batch_date, count(DISTINCT (vpn, hack, cyber, security, wifi)) AS variants
FROM newest GROUP BY geoName, start_date, end_date, batch_date
HAVING count(DISTINCT (vpn, hack, cyber, security, wifi)) > 1
