-- Transactions with two or more distinct matched buyers.
WITH tb AS (SELECT DISTINCT h.transaction_code AS purchase_transaction, h.buyer_id AS user_buyer_id, a.created_at AS user_creation_datetime FROM purchase_history h JOIN accounts a ON a.user_id = h.buyer_id AND a.user_bucket = h.buyer_bucket WHERE h.released_at BETWEEN TIMESTAMP '2021-07-01 00:00:00' AND TIMESTAMP '2022-06-30 00:00:00' AND h.ordered_at >= TIMESTAMP '2021-07-01 00:00:00'),
r AS (SELECT *,
        row_number() OVER (PARTITION BY purchase_transaction ORDER BY user_creation_datetime ASC NULLS LAST, user_buyer_id) AS rn,
        count(*) OVER (PARTITION BY purchase_transaction) AS n,
        max(user_creation_datetime) OVER (PARTITION BY purchase_transaction) AS newest
      FROM tb)
SELECT purchase_transaction, n AS buyer_count, user_buyer_id AS first_buyer, newest AS newest_created_at
FROM r WHERE rn = 1 AND n >= 2
