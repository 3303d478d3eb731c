-- Value curve of new buyers per first-order month: active buyers, purchases and BRL GMV by months since.
WITH cp AS (SELECT DISTINCT p.purchase_id, p.buyer_id, p.order_date, p.release_date, p.currency,
         coalesce(p.total_value, p.base_value + coalesce(p.costs.vat, 0) + coalesce(p.costs.interest, 0)) AS g
  FROM purchases p JOIN accounts a ON a.user_id = p.buyer_id AND a.user_bucket = p.buyer_bucket
  WHERE p.released_at BETWEEN TIMESTAMP '2021-07-01 00:00:00' AND TIMESTAMP '2022-06-30 00:00:00' AND p.ordered_at >= TIMESTAMP '2021-07-01 00:00:00' AND a.created_at >= TIMESTAMP '2021-07-01 00:00:00'),
r AS (SELECT DISTINCT rate_date, from_currency, rate FROM exchange_rates WHERE to_currency = 'BRL'),
gm AS (SELECT cp.purchase_id, min(cp.g * CASE WHEN cp.currency = 'BRL' THEN 1 ELSE r.rate END) AS gmv
       FROM cp LEFT JOIN r ON cp.currency <> 'BRL' AND r.rate_date = cp.release_date AND r.from_currency = cp.currency
       GROUP BY cp.purchase_id),
pm AS (SELECT buyer_id, year(order_date) * 12 + month(order_date) - 1 AS m, count(*) AS n, sum(gmv) AS g
       FROM cp JOIN gm USING (purchase_id) GROUP BY 1, 2),
f AS (SELECT m, n, g, min(m) OVER (PARTITION BY buyer_id) AS c FROM pm),
cv AS (SELECT c, m - c AS k, count(*) AS active_buyers, sum(n) AS purchases, sum(g) AS g FROM f GROUP BY 1, 2),
s AS (SELECT *, sum(CASE WHEN k = 0 THEN active_buyers END) OVER (PARTITION BY c) AS cohort_buyers,
             CAST(sum(g) OVER (PARTITION BY c ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,8)) AS cum
      FROM cv)
SELECT printf('%04d-%02d', c // 12, c % 12 + 1) AS cohort_month, CAST(k AS INTEGER) AS months_since_first,
       cohort_buyers, active_buyers, purchases, CAST(g AS DECIMAL(38,8)) AS gmv_brl, cum AS cumulative_gmv_brl,
       CAST(cum AS DOUBLE) / cohort_buyers AS cumulative_gmv_per_buyer, active_buyers / cohort_buyers AS active_share
FROM s
