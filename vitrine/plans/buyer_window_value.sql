-- Per new buyer: in-window purchases, BRL GMV, first and last order times.
WITH cp AS (SELECT DISTINCT p.purchase_id, p.buyer_id, p.order_date, p.ordered_at, p.release_date, p.currency,
         coalesce(p.total_value, p.base_value + coalesce(p.costs.vat, 0) + coalesce(p.costs.interest, 0)) AS g, a.created_at, a.created_date, a.country
  FROM purchases p JOIN accounts a ON a.user_id = p.buyer_id AND a.user_bucket = p.buyer_bucket
  WHERE p.released_at BETWEEN TIMESTAMP '2021-07-01 00:00:00' AND TIMESTAMP '2022-06-30 00:00:00' AND p.ordered_at >= TIMESTAMP '2021-07-01 00:00:00' AND a.created_at >= TIMESTAMP '2021-07-01 00:00:00'),
r AS (SELECT DISTINCT rate_date, from_currency, rate FROM exchange_rates WHERE to_currency = 'BRL'),
gm AS (SELECT cp.purchase_id, min(cp.g * CASE WHEN cp.currency = 'BRL' THEN 1 ELSE r.rate END) AS gmv
       FROM cp LEFT JOIN r ON cp.currency <> 'BRL' AND r.rate_date = cp.release_date AND r.from_currency = cp.currency
       GROUP BY cp.purchase_id)
SELECT buyer_id AS user_buyer_id, max(created_at) AS user_creation_datetime, count(*) AS purchases,
       CAST(sum(gmv) AS DECIMAL(38,8)) AS gmv_brl, min(ordered_at) AS first_order_datetime,
       max(ordered_at) AS last_order_datetime
FROM cp JOIN gm USING (purchase_id) GROUP BY buyer_id
