-- Query spellings that count as each tracked term.
SELECT lower(trim(query_text)) AS term, query_text, count(DISTINCT search_id) AS searches
FROM search_log WHERE lower(trim(query_text)) IN ('vpn', 'hack', 'cyber', 'security', 'wifi')
GROUP BY query_text
