-- Users with a positive lifetime commission total.
SELECT user_id,
       CAST(sum(producer_value + coproducer_value + affiliate_value) AS DECIMAL(38,2)) AS commission_total,
       true AS has_commission
FROM commissions GROUP BY user_id
HAVING sum(producer_value + coproducer_value + affiliate_value) > 0
