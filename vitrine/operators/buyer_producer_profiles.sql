-- Buyer country and creation time and producer office of each in-window purchase.
WITH pp AS (SELECT DISTINCT p.purchase_id, p.buyer_id, p.buyer_bucket, pr.producer_id, pr.producer_bucket FROM purchases p
  JOIN product_items i ON i.item_id = p.item_id AND i.item_bucket = p.item_bucket
  JOIN products pr ON pr.product_id = i.product_id AND pr.product_bucket = i.product_bucket
  WHERE p.released_at BETWEEN TIMESTAMP '2021-07-01 00:00:00' AND TIMESTAMP '2022-06-30 00:00:00' AND p.ordered_at >= TIMESTAMP '2021-07-01 00:00:00')
SELECT pp.purchase_id, b.country AS user_country, b.created_at AS user_creation_datetime,
       b.created_date AS user_creation_date, o.office AS user_office_name
FROM pp JOIN accounts b ON b.user_id = pp.buyer_id AND b.user_bucket = pp.buyer_bucket
        JOIN accounts o ON o.user_id = pp.producer_id AND o.user_bucket = pp.producer_bucket
