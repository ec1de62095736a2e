-- Raw intervals that are not Sunday-to-Sunday weeks.
SELECT start_date, end_date, (end_date - start_date)::INTEGER AS length_days,
       dayofweek(start_date) = 0 AS starts_on_sunday, count(*) AS rows
FROM interest_raw GROUP BY start_date, end_date
HAVING end_date - start_date <> 7 OR dayofweek(start_date) <> 0
