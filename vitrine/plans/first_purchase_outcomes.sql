-- Per new buyer, what was known at the first purchase and what the buyer did within 365 days.
WITH rates AS (SELECT DISTINCT rate_date, from_currency, rate FROM exchange_rates WHERE to_currency = 'BRL'),
priced AS (SELECT p.purchase_id, min(coalesce(p.total_value, p.base_value + coalesce(p.costs.vat, 0) + coalesce(p.costs.interest, 0))
                  * CASE WHEN p.currency = 'BRL' THEN 1 ELSE r.rate END) AS gmv
           FROM purchases p LEFT JOIN rates r ON r.rate_date = p.release_date AND r.from_currency = p.currency
           GROUP BY p.purchase_id),
kept AS (SELECT DISTINCT p.buyer_id, p.purchase_id, p.ordered_at, pr.product_id
         FROM purchases p
         JOIN accounts a ON a.user_id = p.buyer_id AND a.user_bucket = p.buyer_bucket AND a.created_at >= TIMESTAMP '2021-07-01'
         JOIN product_items i ON i.item_id = p.item_id AND i.item_bucket = p.item_bucket
         JOIN products pr ON pr.product_id = i.product_id AND pr.product_bucket = i.product_bucket
         JOIN accounts o ON o.user_id = pr.producer_id AND o.user_bucket = pr.producer_bucket
         WHERE p.extra_info IS NOT NULL AND p.released_at BETWEEN TIMESTAMP '2021-07-01' AND TIMESTAMP '2022-06-30'
           AND p.ordered_at >= TIMESTAMP '2021-07-01'),
firsts AS (SELECT * FROM kept QUALIFY row_number() OVER (PARTITION BY buyer_id ORDER BY ordered_at, purchase_id) = 1),
own AS (SELECT DISTINCT f.buyer_id, p.purchase_id, p.ordered_at,
               (p.ordered_at, p.purchase_id) < (f.ordered_at, f.purchase_id) AS earlier, p.purchase_id = f.purchase_id AS is_first,
               p.ordered_at <= f.ordered_at + INTERVAL 365 DAY AS in_time
        FROM firsts f JOIN purchases p ON p.buyer_id = f.buyer_id
        WHERE p.released_at IS NOT NULL AND p.ordered_at IS NOT NULL),
outcome AS (SELECT buyer_id, count(*) FILTER (WHERE earlier) AS earlier_purchases,
                   count(*) FILTER (WHERE NOT earlier AND NOT is_first AND in_time) AS later_purchases,
                   sum(gmv) FILTER (WHERE NOT earlier AND in_time) AS value
            FROM own JOIN priced USING (purchase_id) GROUP BY 1)
SELECT f.buyer_id AS user_buyer_id, f.purchase_id AS first_purchase_id, f.ordered_at AS first_order_datetime, f.product_id,
       EXISTS (SELECT 1 FROM (SELECT unnest(roles) AS g FROM accounts a WHERE a.user_id = f.buyer_id)
               WHERE g.role_id = 186 AND g.granted_at <= f.ordered_at) AS had_signup,
       coalesce((SELECT sum(producer_value + coproducer_value + affiliate_value) FROM commissions c
                 WHERE c.user_id = f.buyer_id AND c.accumulated_at <= f.ordered_at), 0) > 0 AS had_commission,
       earlier_purchases, later_purchases, CAST(coalesce(value, 0) AS DECIMAL(38,8)) AS value_brl
FROM firsts f JOIN outcome USING (buyer_id)
