-- Landed rows that ingest rejects, with the first failing reason.
WITH p AS (SELECT *, (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END) AS s, (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END) AS e FROM extract_landing)
SELECT file_id, geoName, vpn, hack, cyber, security, wifi, start_date, end_date, landed_at,
  CASE WHEN geoName IS NULL THEN 'null_region'
       WHEN s IS NULL OR e IS NULL THEN 'bad_date'
       WHEN s > e THEN 'reversed' END AS reason
FROM p WHERE geoName IS NULL OR s IS NULL OR e IS NULL OR s > e
