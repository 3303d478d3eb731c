-- Released purchases and the share refunded or charged back, per format label.
WITH pp AS (SELECT DISTINCT p.purchase_id, p.status, CASE pr.format_id WHEN 1 THEN 'E-books, Documents' WHEN 2 THEN 'Software' WHEN 3 THEN 'Apps'
    WHEN 4 THEN 'Video Lessons, Screencasts, Movies' WHEN 5 THEN 'Audios, Musics, Ringtones'
    WHEN 6 THEN 'Templates, Source Code' WHEN 7 THEN 'Images'
    WHEN 8 THEN 'Online Courses, Members Site, Signature Services' WHEN 9 THEN 'Serial Codes, Discount Coupons'
    WHEN 10 THEN 'E-tickets' WHEN 11 THEN 'Online Services' WHEN 12 THEN 'Online Events' WHEN 13 THEN 'Bundle' END AS product_category FROM purchases p
  JOIN product_items i ON i.item_id = p.item_id AND i.item_bucket = p.item_bucket
  JOIN products pr ON pr.product_id = i.product_id AND pr.product_bucket = i.product_bucket
  WHERE p.released_at IS NOT NULL)
SELECT product_category, count(*) AS released,
       count(*) FILTER (WHERE upper(trim(status)) IN ('REFUNDED', 'CHARGEBACK')) AS refunded,
       (count(*) FILTER (WHERE upper(trim(status)) IN ('REFUNDED', 'CHARGEBACK'))) / count(*) AS refund_rate
FROM pp GROUP BY product_category
