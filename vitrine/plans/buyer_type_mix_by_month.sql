-- Distinct buyers and purchases per order month and buyer type.
WITH p AS (SELECT DISTINCT purchase_id, buyer_id, buyer_bucket, order_date FROM purchases p WHERE p.released_at BETWEEN TIMESTAMP '2021-07-01 00:00:00' AND TIMESTAMP '2022-06-30 00:00:00' AND p.ordered_at >= TIMESTAMP '2021-07-01 00:00:00'),
earners AS (SELECT user_id FROM commissions GROUP BY user_id
            HAVING sum(producer_value + coproducer_value + affiliate_value) > 0),
grants AS (SELECT user_id, unnest(roles) AS r FROM accounts),
signup_count AS (SELECT user_id, count(*) FILTER (WHERE r.role_id = 186) AS s FROM grants GROUP BY user_id),
pure AS (SELECT user_id, user_bucket FROM accounts WHERE len(roles) = 1 AND roles[1].role_id = 1),
x AS (SELECT p.purchase_id, p.buyer_id, strftime(p.order_date, '%Y-%m') AS order_month,
        CASE WHEN pure.user_id IS NOT NULL THEN 'pure_buyer' WHEN earners.user_id IS NOT NULL THEN 'buyer_with_sales'
             WHEN signup_count.s = 1 THEN 'buyer_signup_no_sales' WHEN signup_count.s = 0 THEN 'pure_buyer' END AS user_type
      FROM p
      LEFT JOIN pure ON pure.user_id = p.buyer_id AND pure.user_bucket = p.buyer_bucket
      LEFT JOIN earners ON earners.user_id = p.buyer_id
      LEFT JOIN signup_count ON signup_count.user_id = p.buyer_id)
SELECT order_month, user_type, count(DISTINCT buyer_id) AS buyers, count(DISTINCT purchase_id) AS purchases
FROM x GROUP BY 1, 2
