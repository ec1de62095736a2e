-- Which regions and intervals of final pass all checks, else the first reason.
WITH g AS (
  SELECT country, start_date, end_date, count(*) AS term_rows, CAST(sum(search_term_interest) AS BIGINT) AS total,
         count(DISTINCT search_term) AS terms, max(search_term_interest) AS highest,
         list_sort(list(DISTINCT search_term)) = ['cyber', 'hack', 'security', 'vpn', 'wifi'] AS complete
  FROM interest_final GROUP BY ALL
),
judged AS (
  SELECT *, CASE WHEN term_rows > terms THEN 'duplicate' WHEN NOT complete THEN 'terms'
                 WHEN highest IS NULL OR highest <= 0 THEN 'zero' WHEN total NOT BETWEEN 98 AND 102 THEN 'total' END AS reason
  FROM g
)
SELECT country, start_date, end_date, term_rows, total, reason IS NULL AS published, reason FROM judged
