-- Final with one row per key; groups that lost a row are ranked anew.
WITH kept AS (
  SELECT *, count(*) OVER (PARTITION BY country, search_term, start_date, end_date) AS copies FROM interest_final
  QUALIFY row_number() OVER (PARTITION BY country, search_term, start_date, end_date
                             ORDER BY rank, search_term_interest DESC NULLS LAST) = 1
)
SELECT country, search_term, search_term_interest, start_date, end_date,
       CASE WHEN max(copies) OVER (PARTITION BY country, start_date, end_date) = 1 THEN rank
            ELSE row_number() OVER (PARTITION BY country, start_date, end_date
                                    ORDER BY search_term_interest DESC NULLS LAST, search_term = 'vpn', search_term) END AS rank
FROM kept
