-- Each key's values and ranks by its earliest and by its newest fetch.
WITH picked AS (
  SELECT *, 'old' AS side FROM interest_raw
  QUALIFY row_number() OVER (
    PARTITION BY geoName, start_date, end_date
    ORDER BY batch_date, vpn DESC NULLS LAST, hack DESC NULLS LAST, cyber DESC NULLS LAST, security DESC NULLS LAST, wifi DESC NULLS LAST) = 1
  UNION ALL
  SELECT *, 'new' FROM interest_raw
  QUALIFY row_number() OVER (
    PARTITION BY geoName, start_date, end_date
    ORDER BY batch_date DESC, vpn DESC NULLS LAST, hack DESC NULLS LAST, cyber DESC NULLS LAST, security DESC NULLS LAST, wifi DESC NULLS LAST) = 1
),
long AS (
  SELECT side, geoName AS country, start_date, end_date, unnest(['vpn', 'hack', 'cyber', 'security', 'wifi']) AS search_term,
         unnest([vpn, hack, cyber, security, wifi]) AS interest
  FROM picked
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY side, country, start_date, end_date
                               ORDER BY interest DESC NULLS LAST, search_term = 'vpn', search_term) AS rank
  FROM long
)
SELECT o.country, o.search_term, o.start_date, o.end_date, o.interest AS incremental_interest, o.rank AS incremental_rank,
       n.interest AS rebuilt_interest, n.rank AS rebuilt_rank,
       o.interest IS DISTINCT FROM n.interest OR o.rank <> n.rank AS differs
FROM ranked o JOIN ranked n USING (country, search_term, start_date, end_date)
WHERE o.side = 'old' AND n.side = 'new'
