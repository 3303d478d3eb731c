-- Transactions with two or more distinct buyers in purchase history, with their first sighting.
SELECT transaction_code AS purchase_transaction, count(DISTINCT buyer_id) AS buyer_count,
       min(updated_at) AS first_seen_at
FROM purchase_history GROUP BY transaction_code HAVING count(DISTINCT buyer_id) >= 2
