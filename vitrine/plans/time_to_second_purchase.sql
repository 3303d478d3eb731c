-- Days from each new buyer's first in-window order to the second, summarised per first-order month.
WITH cp AS (SELECT DISTINCT p.purchase_id, p.buyer_id, p.ordered_at
  FROM purchases p JOIN accounts a ON a.user_id = p.buyer_id AND a.user_bucket = p.buyer_bucket
  WHERE p.released_at BETWEEN TIMESTAMP '2021-07-01 00:00:00' AND TIMESTAMP '2022-06-30 00:00:00' AND p.ordered_at >= TIMESTAMP '2021-07-01 00:00:00' AND a.created_at >= TIMESTAMP '2021-07-01 00:00:00'),
r AS (SELECT buyer_id, ordered_at, row_number() OVER (PARTITION BY buyer_id ORDER BY ordered_at, purchase_id) AS rk FROM cp),
b AS (SELECT buyer_id, min(CASE WHEN rk = 1 THEN ordered_at END) AS f, min(CASE WHEN rk = 2 THEN ordered_at END) AS s
      FROM r GROUP BY buyer_id),
d AS (SELECT strftime(f, '%Y-%m') AS cohort_month, date_diff('day', CAST(f AS DATE), CAST(s AS DATE)) AS days FROM b)
SELECT cohort_month, count(*) AS buyers, count(days) AS repeat_buyers, count(days) / count(*) AS repeat_share,
       quantile_cont(days, 0.25) AS p25_days_to_second, quantile_cont(days, 0.5) AS median_days_to_second,
       quantile_cont(days, 0.75) AS p75_days_to_second, quantile_cont(days, 0.9) AS p90_days_to_second,
       avg(days) AS mean_days_to_second
FROM d GROUP BY cohort_month
