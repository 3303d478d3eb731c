-- In-window purchases of buyers whose account was created on or after the cohort start.
SELECT DISTINCT p.purchase_id, p.buyer_id AS user_buyer_id, p.ordered_at AS purchase_order_datetime,
       p.released_at AS purchase_release_datetime, a.created_at AS user_creation_datetime
FROM purchases p JOIN accounts a ON a.user_id = p.buyer_id AND a.user_bucket = p.buyer_bucket
WHERE p.released_at BETWEEN TIMESTAMP '2021-07-01 00:00:00' AND TIMESTAMP '2022-06-30 00:00:00'
  AND p.ordered_at >= TIMESTAMP '2021-07-01 00:00:00' AND a.created_at >= TIMESTAMP '2021-07-01 00:00:00'
