-- Each checkout event once.
SELECT DISTINCT event_id, transaction_code, event_type_id, device_id, device_name, occurred_at, received_at, page_url
FROM customer_events
