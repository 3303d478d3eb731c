-- Products with at least one percent of a month's purchases, with their share.
WITH pp AS (SELECT DISTINCT p.purchase_id, strftime(p.order_date, '%Y-%m') AS order_month, i.product_id FROM purchases p
  JOIN product_items i ON i.item_id = p.item_id AND i.item_bucket = p.item_bucket
  JOIN products pr ON pr.product_id = i.product_id AND pr.product_bucket = i.product_bucket),
c AS (SELECT order_month, product_id, count(*) AS n, sum(count(*)) OVER (PARTITION BY order_month) AS total
      FROM pp GROUP BY order_month, product_id)
SELECT order_month, product_id, n / total AS share_estimate FROM c WHERE n / total >= 0.01
