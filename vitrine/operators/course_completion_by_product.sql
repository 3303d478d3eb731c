-- Members, completers and completion rate per product.
WITH e AS (SELECT DISTINCT * FROM enrollments WHERE buyer_id IS NOT NULL AND product_id IS NOT NULL)
SELECT product_id, count(DISTINCT buyer_id) AS members,
       count(DISTINCT buyer_id) FILTER (WHERE is_complete) AS completed,
       (count(DISTINCT buyer_id) FILTER (WHERE is_complete)) / count(DISTINCT buyer_id) AS completion_rate
FROM e GROUP BY product_id
