-- Parsed interval and status of every manual run request.
WITH p AS (SELECT *, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM run_requests)
SELECT request_id, s AS start_date, e AS end_date,
  CASE WHEN start_date IS NULL OR end_date IS NULL THEN 'missing'
       WHEN s IS NULL OR e IS NULL THEN 'bad_date'
       WHEN s > e THEN 'reversed' ELSE 'ok' END AS status
FROM p
