-- Distinct purchases that can be placed in time (purchase id, buyer and order time present).
SELECT DISTINCT purchase_id, buyer_id, item_id, transaction_code, ordered_at, released_at, status, base_value,
       total_value, currency
FROM (SELECT DISTINCT * FROM purchases)
WHERE purchase_id IS NOT NULL AND buyer_id IS NOT NULL AND ordered_at IS NOT NULL
