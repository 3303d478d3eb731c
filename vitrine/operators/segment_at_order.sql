-- Producer segment in the order month of each in-window purchase.
WITH pp AS (SELECT DISTINCT p.purchase_id, p.order_date, pr.product_id, pr.producer_id, pr.producer_bucket FROM purchases p
  JOIN product_items i ON i.item_id = p.item_id AND i.item_bucket = p.item_bucket
  JOIN products pr ON pr.product_id = i.product_id AND pr.product_bucket = i.product_bucket
  WHERE p.released_at BETWEEN TIMESTAMP '2021-07-01 00:00:00' AND TIMESTAMP '2022-06-30 00:00:00' AND p.ordered_at >= TIMESTAMP '2021-07-01 00:00:00')
SELECT pp.purchase_id, pp.producer_id, strftime(pp.order_date, '%Y-%m') AS order_month, s.segment
FROM pp LEFT JOIN segment_history s ON s.user_id = pp.producer_id AND s.user_bucket = pp.producer_bucket
  AND s.month_key = strftime(pp.order_date, '%Y-%m') AND s.month_key >= '2021-07'
