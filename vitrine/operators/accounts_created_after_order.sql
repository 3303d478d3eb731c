-- In-window purchases whose buyer account was created on a later date than the order.
SELECT DISTINCT p.purchase_id, p.buyer_id AS user_buyer_id, p.order_date AS purchase_order_date,
       a.created_date AS user_creation_date
FROM purchases p JOIN accounts a ON a.user_id = p.buyer_id AND a.user_bucket = p.buyer_bucket
WHERE p.released_at BETWEEN TIMESTAMP '2021-07-01 00:00:00' AND TIMESTAMP '2022-06-30 00:00:00'
  AND p.ordered_at >= TIMESTAMP '2021-07-01 00:00:00' AND a.created_date > p.order_date
