-- New buyers per format of their first in-window purchase and where their second one went.
WITH cp AS (SELECT DISTINCT p.purchase_id, p.buyer_id, p.item_id, p.item_bucket, p.ordered_at
  FROM purchases p JOIN accounts a ON a.user_id = p.buyer_id AND a.user_bucket = p.buyer_bucket
  WHERE p.released_at BETWEEN TIMESTAMP '2021-07-01 00:00:00' AND TIMESTAMP '2022-06-30 00:00:00' AND p.ordered_at >= TIMESTAMP '2021-07-01 00:00:00' AND a.created_at >= TIMESTAMP '2021-07-01 00:00:00'),
r AS (SELECT buyer_id, item_id, item_bucket, row_number() OVER (PARTITION BY buyer_id ORDER BY ordered_at, purchase_id) AS rk FROM cp),
ip AS (SELECT i.item_id, i.item_bucket, pr.product_id, pr.producer_id, pr.format_id
       FROM product_items i JOIN products pr ON pr.product_id = i.product_id AND pr.product_bucket = i.product_bucket),
x AS (SELECT r.buyer_id, r.rk, ip.product_id, ip.producer_id, ip.format_id
      FROM r LEFT JOIN ip ON ip.item_id = r.item_id AND ip.item_bucket = r.item_bucket WHERE r.rk <= 2),
b AS (SELECT buyer_id, max(CASE WHEN rk = 2 THEN 1 END) AS has2,
             max(CASE WHEN rk = 1 THEN product_id END) AS p1, max(CASE WHEN rk = 2 THEN product_id END) AS p2,
             max(CASE WHEN rk = 1 THEN producer_id END) AS o1, max(CASE WHEN rk = 2 THEN producer_id END) AS o2,
             max(CASE WHEN rk = 1 THEN format_id END) AS f1
      FROM x GROUP BY buyer_id),
d AS (SELECT coalesce(CASE f1 WHEN 1 THEN 'E-books, Documents' WHEN 2 THEN 'Software' WHEN 3 THEN 'Apps'
    WHEN 4 THEN 'Video Lessons, Screencasts, Movies' WHEN 5 THEN 'Audios, Musics, Ringtones'
    WHEN 6 THEN 'Templates, Source Code' WHEN 7 THEN 'Images'
    WHEN 8 THEN 'Online Courses, Members Site, Signature Services' WHEN 9 THEN 'Serial Codes, Discount Coupons'
    WHEN 10 THEN 'E-tickets' WHEN 11 THEN 'Online Services' WHEN 12 THEN 'Online Events' WHEN 13 THEN 'Bundle' END,
    'unknown') AS first_format,
    CASE WHEN has2 IS NULL THEN 'none' WHEN p1 IS NULL OR p2 IS NULL THEN 'unknown' WHEN p1 = p2 THEN 'same_product'
         WHEN o1 IS NULL OR o2 IS NULL THEN 'unknown' WHEN o1 = o2 THEN 'same_producer' ELSE 'other_producer' END
    AS destination
    FROM b)
SELECT first_format, destination, count(*) AS buyers,
       count(*) / sum(count(*)) OVER (PARTITION BY first_format) AS share_of_format
FROM d GROUP BY 1, 2
