-- Devices of origin of each purchase, Others when unknown.
SELECT DISTINCT p.purchase_id, coalesce(e.device_name, 'Others') AS device_origin
FROM purchases p JOIN customer_events e ON e.transaction_code = p.transaction_code AND e.event_type_id = 4
