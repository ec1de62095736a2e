-- Sessions of signed-in users: a pause of over 30 minutes ends one.
WITH s AS (
  SELECT DISTINCT search_id, user_id, searched_at, lower(trim(query_text, ' ')) AS q FROM search_log WHERE user_id IS NOT NULL
),
marked AS (
  SELECT *, coalesce(searched_at - lag(searched_at) OVER u > INTERVAL 30 MINUTE, true) AS opens
  FROM s WINDOW u AS (PARTITION BY user_id ORDER BY searched_at)
),
numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY searched_at) AS session FROM marked
)
SELECT user_id, min(searched_at) AS started_at, max(searched_at) AS ended_at, count(*) AS searches,
       coalesce(list_sort(list(DISTINCT q) FILTER (q IN ('vpn', 'hack', 'cyber', 'security', 'wifi'))), []) AS terms
FROM numbered GROUP BY user_id, session
