-- Cleaned product dimension with format label, club flag, rating and final category.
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
SELECT product_id, producer_id,
  CASE format_id WHEN 1 THEN 'E-books, Documents' WHEN 2 THEN 'Software' WHEN 3 THEN 'Apps'
    WHEN 4 THEN 'Video Lessons, Screencasts, Movies' WHEN 5 THEN 'Audios, Musics, Ringtones'
    WHEN 6 THEN 'Templates, Source Code' WHEN 7 THEN 'Images'
    WHEN 8 THEN 'Online Courses, Members Site, Signature Services' WHEN 9 THEN 'Serial Codes, Discount Coupons'
    WHEN 10 THEN 'E-tickets' WHEN 11 THEN 'Online Services' WHEN 12 THEN 'Online Events' WHEN 13 THEN 'Bundle'
  END AS product_category,
  CASE WHEN format_id = 8 AND activation_form = 4 AND distribution_form = 2 THEN 'club' ELSE 'not_club' END AS is_club,
  CASE WHEN rating.answers IS NOT NULL THEN 'has_rating' ELSE 'no_rating' END AS has_rating,
  rating.answers AS total_answers_rating, rating.average AS avg_rating, final_category AS category
FROM imp
