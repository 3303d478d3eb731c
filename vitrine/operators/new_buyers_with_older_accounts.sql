-- New buyers whose transactions also list an account created before the cohort start.
WITH c AS (SELECT DISTINCT p.purchase_id, p.transaction_code, p.buyer_id, p.ordered_at
           FROM purchases p JOIN accounts a ON a.user_id = p.buyer_id AND a.user_bucket = p.buyer_bucket
           WHERE p.released_at BETWEEN TIMESTAMP '2021-07-01 00:00:00' AND TIMESTAMP '2022-06-30 00:00:00'
             AND p.ordered_at >= TIMESTAMP '2021-07-01 00:00:00' AND a.created_at >= TIMESTAMP '2021-07-01 00:00:00'),
o AS (SELECT DISTINCT h.transaction_code, h.buyer_id, a.created_at
      FROM purchase_history h JOIN accounts a ON a.user_id = h.buyer_id AND a.user_bucket = h.buyer_bucket
      WHERE h.released_at BETWEEN TIMESTAMP '2021-07-01 00:00:00' AND TIMESTAMP '2022-06-30 00:00:00'
        AND h.ordered_at >= TIMESTAMP '2021-07-01 00:00:00' AND a.created_at < TIMESTAMP '2021-07-01 00:00:00')
SELECT c.buyer_id AS user_buyer_id, o.buyer_id AS older_user_id, o.created_at AS older_creation_datetime,
       count(DISTINCT c.transaction_code) AS shared_transactions, min(c.ordered_at) AS first_shared_order
FROM c JOIN o ON o.transaction_code = c.transaction_code GROUP BY ALL
