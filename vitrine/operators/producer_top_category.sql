-- Commonest category of each producer, ties to the smallest category.
WITH c AS (SELECT producer_id, category, count(*) AS n FROM products WHERE category IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY producer_id ORDER BY n DESC, category) AS rn FROM c)
SELECT producer_id, category, n AS products FROM r WHERE rn = 1
