-- Subscription attributes of each purchase whose item is known.
WITH p AS (SELECT DISTINCT p.purchase_id, i.subscription_id, i.subscription_bucket FROM purchases p
           JOIN product_items i ON i.item_id = p.item_id AND i.item_bucket = p.item_bucket),
m AS (SELECT p.purchase_id, s.* FROM p LEFT JOIN subscriptions s
      ON s.subscription_id = p.subscription_id AND s.subscription_id % 10 = p.subscription_bucket)
SELECT purchase_id, subscription_id,
       CASE WHEN plan_id IS NOT NULL THEN 'subscription' ELSE 'single-payment' END AS is_subs,
       status AS subs_status, recurring_value AS subs_value, billing_period AS subs_type, due_day AS subs_due_day,
       started_at AS subs_start_datetime, cancelled_at AS subs_cancellation_datetime,
       last_paid_at AS subs_last_payment_datetime, last_attempt_at AS subs_last_payment_tentative_date
FROM m
