-- Per subscription, the released purchases billed to it over all history and their BRL value.
WITH rates AS (SELECT DISTINCT rate_date, from_currency, rate FROM exchange_rates WHERE to_currency = 'BRL'),
priced AS (SELECT p.purchase_id, min(coalesce(p.total_value, p.base_value + coalesce(p.costs.vat, 0) + coalesce(p.costs.interest, 0))
                  * CASE WHEN p.currency = 'BRL' THEN 1 ELSE r.rate END) AS gmv
           FROM purchases p LEFT JOIN rates r ON r.rate_date = p.release_date AND r.from_currency = p.currency
           GROUP BY p.purchase_id),
billed AS (SELECT DISTINCT i.subscription_id, p.purchase_id, p.buyer_id, p.released_at, p.recurrence.recurrence_number AS cycle
           FROM purchases p JOIN product_items i ON i.item_id = p.item_id AND i.item_bucket = p.item_bucket
           WHERE p.released_at IS NOT NULL AND i.subscription_bucket = i.subscription_id % 10)
SELECT s.subscription_id, count(b.purchase_id) AS purchases, count(DISTINCT b.buyer_id) AS buyers, max(cycle) AS last_cycle,
       min(released_at) AS first_released_at, max(released_at) AS last_released_at, CAST(sum(gmv) AS DECIMAL(38,8)) AS value_brl
FROM subscriptions s LEFT JOIN billed b USING (subscription_id) LEFT JOIN priced USING (purchase_id)
GROUP BY 1
