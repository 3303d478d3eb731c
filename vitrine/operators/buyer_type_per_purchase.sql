-- Buyer type of each in-window purchase, one row per producer sign-up grant of the buyer.
WITH p AS (SELECT DISTINCT purchase_id, buyer_id, buyer_bucket FROM purchases WHERE released_at BETWEEN TIMESTAMP '2021-07-01 00:00:00' AND TIMESTAMP '2022-06-30 00:00:00' AND ordered_at >= TIMESTAMP '2021-07-01 00:00:00'),
earners AS (SELECT user_id FROM commissions GROUP BY user_id
            HAVING sum(producer_value + coproducer_value + affiliate_value) > 0),
grants AS (SELECT user_id, unnest(roles) AS r FROM accounts),
signup_count AS (SELECT user_id, count(*) FILTER (WHERE r.role_id = 186) AS s FROM grants GROUP BY user_id),
signups AS (SELECT user_id, r.granted_at AS g FROM grants WHERE r.role_id = 186),
pure AS (SELECT user_id, user_bucket FROM accounts WHERE len(roles) = 1 AND roles[1].role_id = 1),
x AS (
  SELECT p.purchase_id, p.buyer_id, pure.user_id IS NOT NULL AS is_pure, earners.user_id IS NOT NULL AS com,
         signup_count.s AS s
  FROM p
  LEFT JOIN pure ON pure.user_id = p.buyer_id AND pure.user_bucket = p.buyer_bucket
  LEFT JOIN earners ON earners.user_id = p.buyer_id
  LEFT JOIN signup_count ON signup_count.user_id = p.buyer_id
)
SELECT x.purchase_id, x.buyer_id AS user_buyer_id,
       CASE WHEN is_pure THEN 'pure_buyer' WHEN com THEN 'buyer_with_sales'
            WHEN s = 1 THEN 'buyer_signup_no_sales' WHEN s = 0 THEN 'pure_buyer' END AS user_type,
       is_pure AS pure_buyer, com AS has_commission, s AS has_186, signups.g AS prod_signup_datetime
FROM x LEFT JOIN signups ON signups.user_id = x.buyer_id
