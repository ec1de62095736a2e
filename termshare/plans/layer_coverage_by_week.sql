-- Regions per interval in each layer.
WITH iv AS (
  SELECT start_date, end_date FROM interest_raw
  UNION SELECT start_date, end_date FROM interest_staging
  UNION SELECT start_date, end_date FROM interest_final
)
SELECT iv.start_date, iv.end_date,
  (SELECT count(DISTINCT geoName) FROM interest_raw r WHERE r.start_date = iv.start_date AND r.end_date = iv.end_date) AS raw_regions,
  (SELECT count(DISTINCT country) FROM interest_staging s WHERE s.start_date = iv.start_date AND s.end_date = iv.end_date) AS staging_regions,
  (SELECT count(DISTINCT country) FROM interest_final f WHERE f.start_date = iv.start_date AND f.end_date = iv.end_date) AS final_regions
FROM iv
