-- Topics filed under two or more distinct categories.
SELECT topic, count(DISTINCT category) AS categories, count(*) AS products
FROM products WHERE topic IS NOT NULL AND category IS NOT NULL
GROUP BY topic HAVING count(DISTINCT category) >= 2
