-- Groups where vpn's interest equals another term's.
WITH v AS (
  SELECT country, search_term, start_date, end_date, search_term_interest, rank
  FROM interest_final WHERE country IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY country, search_term, start_date, end_date
    ORDER BY rank ASC, search_term_interest DESC NULLS LAST) = 1
),
g AS (
  SELECT country, start_date, end_date,
         max(search_term_interest) FILTER (WHERE search_term = 'vpn') AS vpn_interest,
         max(rank) FILTER (WHERE search_term = 'vpn') AS vpn_rank
  FROM v GROUP BY ALL
)
SELECT g.country, g.start_date, g.end_date, g.vpn_interest,
       (SELECT count(*) FROM v WHERE v.country = g.country AND v.start_date = g.start_date AND v.end_date = g.end_date
          AND v.search_term <> 'vpn' AND v.search_term_interest = g.vpn_interest) AS tied_terms,
       g.vpn_rank
FROM g WHERE g.vpn_interest IS NOT NULL AND tied_terms > 0
