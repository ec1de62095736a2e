-- One row per distinct search (copies of a search are identical rows).
SELECT DISTINCT * FROM search_log
