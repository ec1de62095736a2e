-- How the newest fetch of every raw key totals up.
WITH latest AS (
  SELECT * FROM interest_raw
  QUALIFY row_number() OVER (
    PARTITION BY geoName, start_date, end_date
    ORDER BY batch_date DESC, vpn DESC NULLS LAST, hack DESC NULLS LAST, cyber DESC NULLS LAST,
             security DESC NULLS LAST, wifi DESC NULLS LAST) = 1
),
t AS (
  SELECT CASE WHEN coalesce(vpn, hack, cyber, security, wifi) IS NULL THEN NULL
              ELSE coalesce(vpn, 0) + coalesce(hack, 0) + coalesce(cyber, 0) + coalesce(security, 0) + coalesce(wifi, 0) END AS total,
         (vpn IS NULL OR hack IS NULL OR cyber IS NULL OR security IS NULL OR wifi IS NULL) AS has_null
  FROM latest
)
SELECT total, count(*) AS keys, count(*) FILTER (WHERE has_null) AS keys_with_null FROM t GROUP BY total
