-- Longest run of consecutive rank-1 weeks per region and term.
WITH firsts AS (
  SELECT DISTINCT country, search_term, start_date FROM interest_final
  WHERE country IS NOT NULL AND end_date = start_date + 7 AND rank = 1
),
marked AS (
  SELECT *, CASE WHEN EXISTS (SELECT 1 FROM firsts p WHERE p.country = f.country AND p.search_term = f.search_term
                               AND p.start_date = f.start_date - 7) THEN 0 ELSE 1 END AS is_start
  FROM firsts f
),
runs AS (
  SELECT s.country, s.search_term, s.start_date AS streak_start,
         (SELECT count(*) FROM firsts x WHERE x.country = s.country AND x.search_term = s.search_term
            AND x.start_date >= s.start_date AND (x.start_date - s.start_date) % 7 = 0
            AND x.start_date < coalesce((SELECT min(e.start_date) FROM marked e WHERE e.country = s.country AND e.search_term = s.search_term
                                          AND e.is_start = 1 AND e.start_date > s.start_date AND (e.start_date - s.start_date) % 7 = 0),
                                         DATE '9999-12-31')) AS longest_streak
  FROM marked s WHERE s.is_start = 1
)
SELECT country, search_term, longest_streak, streak_start FROM runs
QUALIFY row_number() OVER (PARTITION BY country, search_term ORDER BY longest_streak DESC, streak_start ASC) = 1
