WITH paid AS (
  SELECT DISTINCT s.subscription_id, s.billing_period, s.cancelled_at, p.released_at::date AS paid_date
  FROM purchases AS p
  JOIN product_items AS i ON i.item_id = p.item_id AND i.item_bucket = p.item_bucket
  JOIN subscriptions AS s ON s.subscription_id = i.subscription_id AND s.subscription_id % 10 = i.subscription_bucket
  WHERE p.released_at IS NOT NULL
), n AS (
  SELECT *, paid_date + billing_period AS due_date,
    lead(paid_date) OVER (PARTITION BY subscription_id ORDER BY paid_date) AS paid_again_date
  FROM paid
)
SELECT subscription_id, paid_date, due_date::date AS due_date, paid_again_date FROM n
WHERE billing_period > 0 AND (paid_again_date IS NULL OR paid_again_date > due_date)
  AND (cancelled_at IS NULL OR cancelled_at::date > due_date)
  AND due_date < (SELECT max(released_at::date) FROM purchases)
