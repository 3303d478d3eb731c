-- Commonest category of each subcategory, ties to the smallest category.
WITH c AS (SELECT subcategory, category, count(product_id) AS n FROM products
           WHERE topic IS NOT NULL AND subcategory IS NOT NULL AND category IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY subcategory ORDER BY n DESC, category) AS rn FROM c)
SELECT subcategory, category, n AS products FROM r WHERE rn = 1
