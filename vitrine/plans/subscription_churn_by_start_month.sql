-- Subscriptions started, cancelled, cancelled within 90 days and with a plan, per start month.
SELECT strftime(started_at, '%Y-%m') AS start_month, count(*) AS subscriptions, count(cancelled_at) AS cancelled,
       count(*) FILTER (WHERE epoch_us(cancelled_at) - epoch_us(started_at) < 7776000000000) AS cancelled_90d,
       count(plan_id) AS with_plan
FROM subscriptions GROUP BY 1
