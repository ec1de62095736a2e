-- Other queries made by the searchers of each term, by distinct users.
WITH made AS (
  SELECT DISTINCT user_id, lower(trim(query_text)) AS query FROM search_log
  WHERE user_id IS NOT NULL AND trim(query_text) <> ''
),
users AS (SELECT query, count(*) AS n FROM made GROUP BY query),
common AS (
  SELECT t.query AS term, q.query, count(*) AS n FROM made t JOIN made q ON t.user_id = q.user_id AND t.query <> q.query
  WHERE t.query IN ('vpn', 'hack', 'cyber', 'security', 'wifi') GROUP BY ALL
)
SELECT c.term, c.query, t.n AS term_users, q.n AS query_users, c.n AS common_users,
       CAST(c.n * (SELECT count(DISTINCT user_id) FROM made) AS DOUBLE) / (t.n * q.n) AS lift
FROM common c JOIN users t ON t.query = c.term JOIN users q ON q.query = c.query
