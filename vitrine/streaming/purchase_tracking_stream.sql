WITH p AS (
  SELECT DISTINCT purchase_id, transaction_code, ordered_at FROM purchases WHERE ordered_at IS NOT NULL
), e AS (
  SELECT DISTINCT event_id, transaction_code, occurred_at, device_name FROM customer_events WHERE event_type_id = 4
), m AS (
  SELECT p.purchase_id, p.transaction_code, e.event_id, e.occurred_at, e.device_name,
    row_number() OVER (PARTITION BY p.purchase_id ORDER BY e.occurred_at NULLS LAST, e.event_id NULLS LAST) AS place
  FROM p LEFT JOIN e ON e.transaction_code = p.transaction_code
    AND e.occurred_at BETWEEN p.ordered_at - INTERVAL 900 SECOND AND p.ordered_at + INTERVAL 900 SECOND
)
SELECT purchase_id, transaction_code AS purchase_transaction, event_id, occurred_at AS tracked_at, device_name AS device
FROM m WHERE place = 1
