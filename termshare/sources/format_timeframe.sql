-- Timeframe text of every valid manual run request.
WITH p AS (SELECT *, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM run_requests)
SELECT request_id, strftime(s, '%Y-%m-%d') || ' ' || strftime(e, '%Y-%m-%d') AS timeframe
FROM p WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e
