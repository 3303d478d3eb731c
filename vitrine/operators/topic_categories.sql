-- Distinct (category, topic) pairs with both present.
SELECT DISTINCT category, topic FROM products WHERE category IS NOT NULL AND topic IS NOT NULL
