-- Distinct purchase-event times and devices of in-window transactions.
SELECT DISTINCT occurred_at AS origin_datetime, transaction_code AS purchase_transaction, device_name AS device
FROM customer_events
WHERE event_type_id = 4
  AND occurred_at BETWEEN TIMESTAMP '2021-06-01 00:00:00' AND TIMESTAMP '2022-07-05 00:00:00'
  AND transaction_code IN (SELECT transaction_code FROM purchases p WHERE p.released_at BETWEEN TIMESTAMP '2021-07-01 00:00:00' AND TIMESTAMP '2022-06-30 00:00:00' AND p.ordered_at >= TIMESTAMP '2021-07-01 00:00:00')
