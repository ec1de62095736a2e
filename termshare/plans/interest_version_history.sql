-- Versions of each raw key's values, with the days on which each was current.
WITH speaking AS (
  SELECT * FROM interest_raw
  QUALIFY row_number() OVER (
    PARTITION BY geoName, start_date, end_date, batch_date
    ORDER BY vpn DESC NULLS LAST, hack DESC NULLS LAST, cyber DESC NULLS LAST, security DESC NULLS LAST, wifi DESC NULLS LAST) = 1
),
changed AS (
  SELECT a.* FROM speaking a
  WHERE NOT EXISTS (
    SELECT 1 FROM speaking b
    WHERE b.geoName = a.geoName AND b.start_date = a.start_date AND b.end_date = a.end_date
      AND b.batch_date = (SELECT max(c.batch_date) FROM speaking c WHERE c.geoName = a.geoName AND c.start_date = a.start_date
                            AND c.end_date = a.end_date AND c.batch_date < a.batch_date)
      AND b.vpn IS NOT DISTINCT FROM a.vpn AND b.hack IS NOT DISTINCT FROM a.hack AND b.cyber IS NOT DISTINCT FROM a.cyber
      AND b.security IS NOT DISTINCT FROM a.security AND b.wifi IS NOT DISTINCT FROM a.wifi)
),
versions AS (
  SELECT *, row_number() OVER k AS version, lead(batch_date) OVER k AS valid_to
  FROM changed WINDOW k AS (PARTITION BY geoName, start_date, end_date ORDER BY batch_date)
)
SELECT v.geoName, v.start_date, v.end_date, v.version, v.vpn, v.hack, v.cyber, v.security, v.wifi,
       v.batch_date AS valid_from, v.valid_to, count(*) AS fetches
FROM versions v JOIN interest_raw r
  ON r.geoName = v.geoName AND r.start_date = v.start_date AND r.end_date = v.end_date
 AND r.batch_date >= v.batch_date AND (v.valid_to IS NULL OR r.batch_date < v.valid_to)
GROUP BY ALL
