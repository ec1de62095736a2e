-- Searches per week received after the week closed plus 24 hours.
WITH s AS (
  SELECT search_id, min(searched_at) AS searched_at, min(received_at) AS received_at FROM search_log GROUP BY search_id
),
w AS (SELECT *, ((DATE '1970-01-01' + CAST(floor(epoch(searched_at) / 86400) AS INTEGER)) - CAST(dayofweek((DATE '1970-01-01' + CAST(floor(epoch(searched_at) / 86400) AS INTEGER))) AS INTEGER)) AS start_date FROM s)
SELECT start_date, start_date + 7 AS end_date, count(*) AS searches,
       count(*) FILTER (WHERE epoch_us(received_at) > (CAST(start_date + 7 - DATE '1970-01-01' AS BIGINT) * 86400 + 24 * 3600) * 1000000) AS late,
       max(floor((epoch_us(received_at) - epoch_us(searched_at)) / 1000000))::BIGINT AS max_delay_seconds
FROM w GROUP BY start_date
