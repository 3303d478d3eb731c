WITH e AS (
  SELECT DISTINCT event_id, transaction_code, occurred_at, device_id, event_type_id FROM customer_events
  WHERE transaction_code IS NOT NULL
), s AS (
  SELECT *, CASE WHEN epoch_us(occurred_at) - epoch_us(lag(occurred_at) OVER w) > 1800000000 THEN 1 ELSE 0 END AS starts
  FROM e WINDOW w AS (PARTITION BY transaction_code ORDER BY occurred_at, event_id)
), n AS (
  SELECT *, sum(starts) OVER (PARTITION BY transaction_code ORDER BY occurred_at, event_id) AS session FROM s
)
SELECT transaction_code AS purchase_transaction, min(occurred_at) AS session_start, max(occurred_at) AS session_end,
  count(*) AS events, count(DISTINCT device_id) AS devices, bool_or(event_type_id = 4) AS has_purchase
FROM n GROUP BY transaction_code, session
