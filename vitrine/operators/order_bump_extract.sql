-- Checkout attributes of new buyers' in-window purchases.
SELECT DISTINCT p.purchase_id, p.payment_method AS payment_method_description,
       p.payment_engine AS purchase_payment_engine, p.sale_type AS purchase_sale_type,
       p.bump_type AS order_bump_type, p.parent_id AS purchase_parent_id
FROM purchases p JOIN accounts a ON a.user_id = p.buyer_id AND a.user_bucket = p.buyer_bucket
WHERE p.released_at BETWEEN TIMESTAMP '2021-07-01 00:00:00' AND TIMESTAMP '2022-06-30 00:00:00'
  AND p.ordered_at >= TIMESTAMP '2021-07-01 00:00:00' AND a.created_at >= TIMESTAMP '2021-07-01 00:00:00'
