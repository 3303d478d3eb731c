WITH s AS (
  SELECT billing_period, coalesce(cancelled_at < TIMESTAMP '2023-07-01', FALSE) AS cancelled,
    greatest(0, (epoch_us(CASE WHEN cancelled_at < TIMESTAMP '2023-07-01' THEN cancelled_at ELSE TIMESTAMP '2023-07-01' END)
      - epoch_us(started_at)) // 86400000000) AS age
  FROM (SELECT DISTINCT subscription_id, billing_period, started_at, cancelled_at FROM subscriptions)
  WHERE started_at < TIMESTAMP '2023-07-01'
), f AS (
  SELECT d.billing_period, d.age, 1 - count(*) FILTER (s.age = d.age AND s.cancelled) / count(*) AS kept
  FROM (SELECT DISTINCT billing_period, age FROM s WHERE cancelled) AS d
  JOIN s ON s.billing_period IS NOT DISTINCT FROM d.billing_period AND s.age >= d.age
  GROUP BY ALL
), m AS (
  SELECT billing_period, unnest(generate_series(0, max(age) // 30))::int AS age_month FROM s GROUP BY billing_period
)
SELECT billing_period, age_month,
  (SELECT count(*) FROM s WHERE s.billing_period IS NOT DISTINCT FROM m.billing_period AND s.age >= 30 * m.age_month) AS at_risk,
  coalesce((SELECT product(f.kept) FROM f WHERE f.billing_period IS NOT DISTINCT FROM m.billing_period
    AND f.age < 30 * m.age_month), 1.0) AS survival
FROM m
