-- Raw rows each distinct valid requested interval appends, with its first request.
WITH p AS (SELECT *, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM run_requests),
ok AS (SELECT * FROM p WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e),
firsts AS (
  SELECT s AS start_date, e AS end_date, request_id AS first_request_id FROM ok
  QUALIFY row_number() OVER (PARTITION BY s, e ORDER BY requested_at, request_id) = 1
),
landed AS (SELECT (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM extract_landing WHERE geoName IS NOT NULL)
SELECT f.start_date, f.end_date, f.first_request_id,
       (SELECT count(*) FROM landed l WHERE l.s = f.start_date AND l.e = f.end_date) AS raw_rows
FROM firsts f
