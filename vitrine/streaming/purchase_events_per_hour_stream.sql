-- Distinct purchase events and transactions per hour and device.
SELECT date_trunc('hour', occurred_at) AS hour_start, coalesce(device_name, 'Others') AS device,
       count(DISTINCT event_id) AS events, count(DISTINCT transaction_code) AS transactions
FROM customer_events WHERE event_type_id = 4 GROUP BY 1, 2
