-- Distinct devices of purchase events of in-window transactions in one event-date slice.
SELECT DISTINCT transaction_code AS purchase_transaction, device_name AS device
FROM customer_events
WHERE event_type_id = 4
  AND occurred_at BETWEEN TIMESTAMP '2022-02-01 00:00:00' AND TIMESTAMP '2022-03-31 00:00:00'
  AND transaction_code IN (SELECT transaction_code FROM purchases p WHERE p.released_at BETWEEN TIMESTAMP '2021-07-01 00:00:00' AND TIMESTAMP '2022-06-30 00:00:00' AND p.ordered_at >= TIMESTAMP '2021-07-01 00:00:00')
