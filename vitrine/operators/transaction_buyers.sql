-- Distinct buyer accounts of each in-window transaction.
SELECT DISTINCT h.transaction_code AS purchase_transaction, h.buyer_id AS user_buyer_id,
       a.created_at AS user_creation_datetime
FROM purchase_history h JOIN accounts a ON a.user_id = h.buyer_id AND a.user_bucket = h.buyer_bucket
WHERE h.released_at BETWEEN TIMESTAMP '2021-07-01 00:00:00' AND TIMESTAMP '2022-06-30 00:00:00' AND h.ordered_at >= TIMESTAMP '2021-07-01 00:00:00'
