-- vpn's interest minus the strongest other term's.
WITH v AS (
  SELECT country, search_term, start_date, end_date, search_term_interest, rank
  FROM interest_final WHERE country IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY country, search_term, start_date, end_date
    ORDER BY rank ASC, search_term_interest DESC NULLS LAST) = 1
)
SELECT *, vpn_interest - best_other AS gap FROM (
  SELECT country, start_date, end_date,
         max(search_term_interest) FILTER (WHERE search_term = 'vpn') AS vpn_interest,
         max(search_term_interest) FILTER (WHERE search_term <> 'vpn') AS best_other
  FROM v GROUP BY country, start_date, end_date
) WHERE vpn_interest IS NOT NULL AND best_other IS NOT NULL
