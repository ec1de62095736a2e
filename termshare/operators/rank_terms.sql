-- Staging rows ranked in their region and interval, the tracked term vpn losing ties.
SELECT country, search_term, search_term_interest, start_date, end_date,
       row_number() OVER (
      PARTITION BY country, start_date, end_date
      ORDER BY search_term_interest DESC NULLS LAST, (search_term = 'vpn') ASC, search_term ASC) AS rank
FROM interest_staging
