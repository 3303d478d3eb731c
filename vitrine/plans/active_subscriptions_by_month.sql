-- Subscriptions active at each month end from 2020-07 to 2023-06 and their summed recurring value.
WITH months AS (SELECT unnest(generate_series(DATE '2020-07-01', DATE '2023-06-01', INTERVAL 1 MONTH)) AS m)
SELECT strftime(m, '%Y-%m') AS month, count(s.subscription_id) AS active_subscriptions,
       CAST(sum(s.recurring_value) AS DECIMAL(38,2)) AS recurring_value_sum
FROM months LEFT JOIN subscriptions s
  ON s.started_at < m + INTERVAL 1 MONTH AND (s.cancelled_at IS NULL OR s.cancelled_at >= m + INTERVAL 1 MONTH)
GROUP BY m
