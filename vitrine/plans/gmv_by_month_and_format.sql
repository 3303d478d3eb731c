-- Purchases, BRL GMV and unpriced purchases per order month and format label.
WITH pp AS (SELECT DISTINCT p.purchase_id, p.order_date, p.release_date, p.currency, coalesce(p.total_value, p.base_value + coalesce(p.costs.vat, 0) + coalesce(p.costs.interest, 0)) AS g,
         pr.product_id, pr.producer_id, pr.producer_bucket, CASE pr.format_id WHEN 1 THEN 'E-books, Documents' WHEN 2 THEN 'Software' WHEN 3 THEN 'Apps'
    WHEN 4 THEN 'Video Lessons, Screencasts, Movies' WHEN 5 THEN 'Audios, Musics, Ringtones'
    WHEN 6 THEN 'Templates, Source Code' WHEN 7 THEN 'Images'
    WHEN 8 THEN 'Online Courses, Members Site, Signature Services' WHEN 9 THEN 'Serial Codes, Discount Coupons'
    WHEN 10 THEN 'E-tickets' WHEN 11 THEN 'Online Services' WHEN 12 THEN 'Online Events' WHEN 13 THEN 'Bundle' END AS product_category
  FROM purchases p
  JOIN product_items i ON i.item_id = p.item_id AND i.item_bucket = p.item_bucket
  JOIN products pr ON pr.product_id = i.product_id AND pr.product_bucket = i.product_bucket
  WHERE p.released_at BETWEEN TIMESTAMP '2021-07-01 00:00:00' AND TIMESTAMP '2022-06-30 00:00:00' AND p.ordered_at >= TIMESTAMP '2021-07-01 00:00:00'),
r AS (SELECT DISTINCT rate_date, from_currency, rate FROM exchange_rates WHERE to_currency = 'BRL'),
gm AS (SELECT pp.purchase_id, min(pp.g * CASE WHEN pp.currency = 'BRL' THEN 1 ELSE r.rate END) AS gmv
       FROM pp LEFT JOIN r ON pp.currency <> 'BRL' AND r.rate_date = pp.release_date AND r.from_currency = pp.currency
       GROUP BY pp.purchase_id),
priced AS (SELECT pp.*, gm.gmv FROM pp JOIN gm USING (purchase_id))
SELECT strftime(order_date, '%Y-%m') AS order_month, product_category, count(*) AS purchases,
       CAST(sum(gmv) AS DECIMAL(38,8)) AS gmv_brl, count(*) FILTER (WHERE gmv IS NULL) AS unpriced
FROM priced GROUP BY 1, 2
