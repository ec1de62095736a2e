-- The five regions whose weekly interest moves most like each region's own.
WITH v AS (
  SELECT country, search_term, start_date, search_term_interest AS x
  FROM interest_final WHERE country IS NOT NULL AND end_date = start_date + 7
  QUALIFY row_number() OVER (
    PARTITION BY country, search_term, start_date
    ORDER BY rank ASC, search_term_interest DESC NULLS LAST) = 1
),
moves AS (
  SELECT country, search_term, start_date, x - avg(x) OVER (PARTITION BY country, search_term) AS move
  FROM v WHERE x IS NOT NULL
),
lengths AS (SELECT country, sqrt(sum(move * move)) AS length FROM moves GROUP BY country HAVING sum(move * move) > 0),
common AS (
  SELECT a.country, b.country AS other_country, sum(a.move * b.move) AS product
  FROM moves a JOIN moves b USING (search_term, start_date) GROUP BY ALL
),
alike AS (
  SELECT a.country, b.country AS other_country, coalesce(product, 0) / (a.length * b.length) AS likeness
  FROM lengths a JOIN lengths b ON a.country <> b.country
  LEFT JOIN common c ON c.country = a.country AND c.other_country = b.country
)
SELECT country, row_number() OVER (PARTITION BY country ORDER BY likeness DESC, other_country) AS place, other_country, likeness
FROM alike QUALIFY place <= 5
