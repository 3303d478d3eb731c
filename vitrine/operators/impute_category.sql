-- Final category: own, else topic's, else producer's commonest, else subcategory's commonest.
WITH tc AS (SELECT DISTINCT category, topic FROM products WHERE category IS NOT NULL AND topic IS NOT NULL),
pc AS (SELECT producer_id, category, count(*) AS n FROM products WHERE category IS NOT NULL GROUP BY ALL),
pt AS (SELECT producer_id, category FROM (
         SELECT *, row_number() OVER (PARTITION BY producer_id ORDER BY n DESC, category) AS rn FROM pc) WHERE rn = 1),
sc AS (SELECT subcategory, category, count(product_id) AS n FROM products
       WHERE topic IS NOT NULL AND subcategory IS NOT NULL AND category IS NOT NULL GROUP BY ALL),
st AS (SELECT subcategory, category FROM (
         SELECT *, row_number() OVER (PARTITION BY subcategory ORDER BY n DESC, category) AS rn FROM sc) WHERE rn = 1),
imp AS (SELECT p.*, coalesce(p.category, tc.category, pt.category, st.category) AS final_category
        FROM products p
        LEFT JOIN tc ON tc.topic = p.topic
        LEFT JOIN pt ON pt.producer_id = p.producer_id
        LEFT JOIN st ON st.subcategory = p.subcategory)
SELECT product_id, final_category AS category FROM imp
