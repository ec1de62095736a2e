-- Final rows whose stored rank disagrees with the rule applied to their group's pairs.
WITH pairs AS (
  SELECT DISTINCT country, start_date, end_date, search_term, search_term_interest FROM interest_final
),
expected AS (
  SELECT *, row_number() OVER (
      PARTITION BY country, start_date, end_date
      ORDER BY search_term_interest DESC NULLS LAST, (search_term = 'vpn') ASC, search_term ASC) AS expected_rank
  FROM pairs
)
SELECT f.country, f.search_term, f.search_term_interest, f.start_date, f.end_date, f.rank, e.expected_rank
FROM interest_final f JOIN expected e
  ON f.country IS NOT DISTINCT FROM e.country AND f.start_date = e.start_date AND f.end_date = e.end_date
 AND f.search_term = e.search_term AND f.search_term_interest IS NOT DISTINCT FROM e.search_term_interest
WHERE f.rank <> e.expected_rank
