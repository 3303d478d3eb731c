-- New buyers per creation month and how many bought again.
WITH cp AS (SELECT DISTINCT p.purchase_id, p.buyer_id, p.order_date, p.ordered_at, p.release_date, p.currency,
         coalesce(p.total_value, p.base_value + coalesce(p.costs.vat, 0) + coalesce(p.costs.interest, 0)) AS g, a.created_at, a.created_date, a.country
  FROM purchases p JOIN accounts a ON a.user_id = p.buyer_id AND a.user_bucket = p.buyer_bucket
  WHERE p.released_at BETWEEN TIMESTAMP '2021-07-01 00:00:00' AND TIMESTAMP '2022-06-30 00:00:00' AND p.ordered_at >= TIMESTAMP '2021-07-01 00:00:00' AND a.created_at >= TIMESTAMP '2021-07-01 00:00:00'),
b AS (SELECT strftime(created_date, '%Y-%m') AS creation_month, buyer_id, count(DISTINCT purchase_id) AS n,
             count(DISTINCT order_date) AS d FROM cp GROUP BY 1, 2)
SELECT creation_month, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       count(*) FILTER (WHERE d >= 2) AS repeat_buyers_2_days,
       (count(*) FILTER (WHERE n >= 2)) / count(*) AS repurchase_rate
FROM b GROUP BY creation_month
