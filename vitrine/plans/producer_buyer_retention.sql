-- New buyers acquired per producer by their first in-window purchase, and how many bought from it again.
WITH cp AS (SELECT DISTINCT p.purchase_id, p.buyer_id, p.item_id, p.item_bucket, p.ordered_at
  FROM purchases p JOIN accounts a ON a.user_id = p.buyer_id AND a.user_bucket = p.buyer_bucket
  WHERE p.released_at BETWEEN TIMESTAMP '2021-07-01 00:00:00' AND TIMESTAMP '2022-06-30 00:00:00' AND p.ordered_at >= TIMESTAMP '2021-07-01 00:00:00' AND a.created_at >= TIMESTAMP '2021-07-01 00:00:00'),
ip AS (SELECT i.item_id, i.item_bucket, pr.producer_id
       FROM product_items i JOIN products pr ON pr.product_id = i.product_id AND pr.product_bucket = i.product_bucket),
x AS (SELECT cp.*, ip.producer_id FROM cp LEFT JOIN ip ON ip.item_id = cp.item_id AND ip.item_bucket = cp.item_bucket),
f AS (SELECT buyer_id, producer_id FROM (
        SELECT buyer_id, producer_id, row_number() OVER (PARTITION BY buyer_id ORDER BY ordered_at, purchase_id) AS rk
        FROM x) WHERE rk = 1 AND producer_id IS NOT NULL),
n AS (SELECT buyer_id, producer_id, count(*) AS n FROM x WHERE producer_id IS NOT NULL GROUP BY 1, 2)
SELECT f.producer_id, count(*) AS acquired_buyers, count(*) FILTER (WHERE n.n >= 2) AS returning_buyers,
       CAST(sum(n.n - 1) AS BIGINT) AS repeat_purchases,
       count(*) FILTER (WHERE n.n >= 2) / count(*) AS return_rate
FROM f JOIN n ON n.buyer_id = f.buyer_id AND n.producer_id = f.producer_id
GROUP BY f.producer_id
