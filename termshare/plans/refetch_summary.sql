-- Fetch history of every raw key.
SELECT geoName, start_date, end_date, count(*) AS fetches, count(DISTINCT batch_date) AS batch_dates,
       min(batch_date) AS first_batch, max(batch_date) AS last_batch,
       count(DISTINCT (vpn, hack, cyber, security, wifi)) > 1 AS values_changed
FROM interest_raw GROUP BY geoName, start_date, end_date
