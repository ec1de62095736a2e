-- Share of regions per interval where vpn ranks first.
SELECT start_date, end_date, count(DISTINCT country) AS regions,
       count(DISTINCT country) FILTER (WHERE search_term = 'vpn' AND rank = 1) AS vpn_first,
       (count(DISTINCT country) FILTER (WHERE search_term = 'vpn' AND rank = 1))::DOUBLE / count(DISTINCT country) AS vpn_first_share
FROM interest_final WHERE country IS NOT NULL
GROUP BY start_date, end_date
