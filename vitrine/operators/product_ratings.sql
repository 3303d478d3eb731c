-- Rating label, answers and average of each product.
SELECT product_id,
       CASE WHEN rating.answers IS NOT NULL THEN 'has_rating' ELSE 'no_rating' END AS has_rating,
       rating.answers AS total_answers_rating, rating.average AS avg_rating
FROM products
