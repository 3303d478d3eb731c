-- Feature table of in-window purchases by new buyers; one row per purchase and per sign-up grant,
-- topic category, same-day rate, subscription feature and segment snapshot it matches.
WITH p AS (
  SELECT DISTINCT * FROM purchases
  WHERE released_at BETWEEN TIMESTAMP '2021-07-01 00:00:00' AND TIMESTAMP '2022-06-30 00:00:00'
    AND ordered_at >= TIMESTAMP '2021-07-01 00:00:00' AND extra_info IS NOT NULL),
earners AS (SELECT user_id FROM commissions GROUP BY user_id
            HAVING sum(producer_value + coproducer_value + affiliate_value) > 0),
grants AS (SELECT user_id, unnest(roles) AS r FROM accounts),
signup_count AS (SELECT user_id, count(*) FILTER (WHERE r.role_id = 186) AS s FROM grants GROUP BY user_id),
signups AS (SELECT user_id, r.granted_at AS g FROM grants WHERE r.role_id = 186),
tc AS (SELECT DISTINCT category, topic FROM products WHERE category IS NOT NULL AND topic IS NOT NULL),
pc AS (SELECT producer_id, category, count(*) AS n FROM products WHERE category IS NOT NULL GROUP BY ALL),
pt AS (SELECT producer_id, category FROM (
         SELECT *, row_number() OVER (PARTITION BY producer_id ORDER BY n DESC, category) AS rn FROM pc) WHERE rn = 1),
sc AS (SELECT subcategory, category, count(product_id) AS n FROM products
       WHERE topic IS NOT NULL AND subcategory IS NOT NULL AND category IS NOT NULL GROUP BY ALL),
st AS (SELECT subcategory, category FROM (
         SELECT *, row_number() OVER (PARTITION BY subcategory ORDER BY n DESC, category) AS rn FROM sc) WHERE rn = 1),
cat AS (
  SELECT pr.product_id,
    CASE pr.format_id WHEN 1 THEN 'E-books, Documents' WHEN 2 THEN 'Software' WHEN 3 THEN 'Apps'
      WHEN 4 THEN 'Video Lessons, Screencasts, Movies' WHEN 5 THEN 'Audios, Musics, Ringtones'
      WHEN 6 THEN 'Templates, Source Code' WHEN 7 THEN 'Images'
      WHEN 8 THEN 'Online Courses, Members Site, Signature Services' WHEN 9 THEN 'Serial Codes, Discount Coupons'
      WHEN 10 THEN 'E-tickets' WHEN 11 THEN 'Online Services' WHEN 12 THEN 'Online Events' WHEN 13 THEN 'Bundle'
    END AS product_category,
    CASE WHEN pr.format_id = 8 AND pr.activation_form = 4 AND pr.distribution_form = 2 THEN 'club'
         ELSE 'not_club' END AS is_club,
    CASE WHEN pr.rating.answers IS NOT NULL THEN 'has_rating' ELSE 'no_rating' END AS has_rating,
    pr.rating.answers AS total_answers_rating, pr.rating.average AS avg_rating,
    coalesce(pr.category, tc.category, pt.category, st.category) AS category
  FROM products pr
  LEFT JOIN tc ON tc.topic = pr.topic
  LEFT JOIN pt ON pt.producer_id = pr.producer_id
  LEFT JOIN st ON st.subcategory = pr.subcategory),
rates AS (SELECT DISTINCT rate_date, from_currency, rate FROM exchange_rates WHERE to_currency = 'BRL'),
base AS (
  SELECT p.*, b.country, b.created_at AS b_created_at, b.created_date AS b_created_date,
         coalesce(len(b.roles) = 1 AND b.roles[1].role_id = 1, false) AS is_pure,
         e.user_id IS NOT NULL AS com, scount.s AS s,
         i.product_id, pr.producer_id, pr.producer_bucket, i.subscription_id AS item_subscription_id,
         i.subscription_bucket, o.office
  FROM p
  JOIN accounts b ON b.user_id = p.buyer_id AND b.user_bucket = p.buyer_bucket
                 AND b.created_at >= TIMESTAMP '2021-07-01 00:00:00'
  LEFT JOIN earners e ON e.user_id = p.buyer_id
  LEFT JOIN signup_count scount ON scount.user_id = p.buyer_id
  JOIN product_items i ON i.item_id = p.item_id AND i.item_bucket = p.item_bucket
  JOIN products pr ON pr.product_id = i.product_id AND pr.product_bucket = i.product_bucket
  JOIN accounts o ON o.user_id = pr.producer_id AND o.user_bucket = pr.producer_bucket),
wide AS (
  SELECT base.*, cat.*EXCLUDE (product_id), c.coupon_id AS matched_coupon, c.discount_value,
         CASE WHEN base.currency = 'BRL' THEN CAST(1 AS DECIMAL(12,6)) ELSE rates.rate END AS rate,
         s.subscription_id AS matched_subscription, s.plan_id, s.status AS subs_status, s.recurring_value,
         s.billing_period, s.due_day, s.started_at, s.cancelled_at, s.last_paid_at, s.last_attempt_at, s.features,
         so.segment AS segment, sa.segment AS segmentation_final_name, sg.g AS signup_time
  FROM base
  JOIN cat ON cat.product_id = base.product_id
  LEFT JOIN coupons c ON c.coupon_id = base.extra_info.coupon_id AND c.coupon_bucket = base.extra_info.coupon_bucket
  LEFT JOIN rates ON base.currency <> 'BRL' AND rates.rate_date = base.release_date
                 AND rates.from_currency = base.currency
  LEFT JOIN subscriptions s ON s.subscription_id = base.item_subscription_id
                           AND s.subscription_id % 10 = base.subscription_bucket
  LEFT JOIN segment_history so ON so.user_id = base.producer_id AND so.user_bucket = base.producer_bucket
                              AND so.month_key = strftime(base.order_date, '%Y-%m') AND so.month_key >= '2021-07'
  LEFT JOIN segment_history sa ON sa.is_active = 1 AND sa.user_id = base.producer_id
                              AND sa.user_bucket = base.producer_bucket
  LEFT JOIN signups sg ON sg.user_id = base.buyer_id)
SELECT purchase_id, buyer_id AS user_buyer_id,
  CASE WHEN is_pure THEN 'pure_buyer' WHEN com THEN 'buyer_with_sales' WHEN s = 1 THEN 'buyer_signup_no_sales'
       WHEN s = 0 THEN 'pure_buyer' END AS user_type,
  country AS user_country, office AS user_office_name, b_created_at AS user_creation_datetime,
  b_created_date AS user_creation_date, signup_time AS prod_signup_datetime,
  released_at AS purchase_release_datetime, release_date AS purchase_release_date,
  ordered_at AS purchase_order_datetime, order_date AS purchase_order_date, status AS purchase_status,
  payment_type AS purchase_payment_type, installments AS purchase_installment_number,
  transaction_code AS purchase_transaction, product_id, producer_id, product_category, is_club, has_rating,
  total_answers_rating, avg_rating, category,
  CAST(coalesce(total_value, base_value + coalesce(costs.vat, 0) + coalesce(costs.interest, 0)) * rate
       AS DECIMAL(38,8)) AS gmv_value_brl,
  matched_subscription AS subscription_id,
  CASE WHEN plan_id IS NOT NULL THEN 'subscription' ELSE 'single-payment' END AS is_subs,
  subs_status, recurring_value AS subs_value, billing_period AS subs_type, due_day AS subs_due_day,
  started_at AS subs_start_datetime, cancelled_at AS subs_cancellation_datetime,
  last_paid_at AS subs_last_payment_datetime, last_attempt_at AS subs_last_payment_tentative_date,
  unnest(CASE WHEN features IS NULL OR len(features) = 0 THEN [NULL::VARCHAR] ELSE features END)
    AS subscription_feature_type,
  recurrence.recurrence_id AS recurrency_id, recurrence.recurrence_number AS recurrency_number,
  CASE WHEN matched_coupon IS NOT NULL THEN 'has_coupon' ELSE 'no_coupon' END AS has_coupon,
  discount_value AS coupon_discount_value, segment, segmentation_final_name
FROM wide
