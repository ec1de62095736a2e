-- Keys held by only one of staging and final.
SELECT DISTINCT 'staging_only' AS side, country, search_term, start_date, end_date FROM interest_staging s
WHERE NOT EXISTS (SELECT 1 FROM interest_final f WHERE f.country = s.country AND f.search_term = s.search_term
                  AND f.start_date = s.start_date AND f.end_date = s.end_date)
UNION ALL
SELECT DISTINCT 'final_only', country, search_term, start_date, end_date FROM interest_final f
WHERE NOT EXISTS (SELECT 1 FROM interest_staging s WHERE f.country = s.country AND f.search_term = s.search_term
                  AND f.start_date = s.start_date AND f.end_date = s.end_date)
