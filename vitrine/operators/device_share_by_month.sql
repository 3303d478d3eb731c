-- Distinct transactions with a purchase event per month and device, and their share of the month.
WITH e AS (SELECT DISTINCT strftime(occurred_at, '%Y-%m') AS event_month, coalesce(device_name, 'Others') AS device,
                  transaction_code
           FROM customer_events WHERE event_type_id = 4 AND transaction_code IS NOT NULL),
m AS (SELECT event_month, count(DISTINCT transaction_code) AS n FROM e GROUP BY event_month)
SELECT e.event_month, e.device, count(*) AS transactions, count(*) / any_value(m.n) AS share
FROM e JOIN m USING (event_month) GROUP BY e.event_month, e.device
