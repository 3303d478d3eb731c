-- Fully classified products per (subcategory, category).
SELECT subcategory, category, count(product_id) AS products FROM products
WHERE topic IS NOT NULL AND subcategory IS NOT NULL AND category IS NOT NULL
GROUP BY subcategory, category
