-- Product rows per (producer, category) among products with a category.
SELECT producer_id, category, count(*) AS products FROM products WHERE category IS NOT NULL
GROUP BY producer_id, category
