-- Raw keys held by more than one row.
SELECT geoName, start_date, end_date, count(*) AS row_count
FROM interest_raw
GROUP BY geoName, start_date, end_date
HAVING count(*) > 1
