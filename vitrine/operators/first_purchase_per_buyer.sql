-- Each buyer's first purchase and days from account creation to it.
WITH p AS (SELECT DISTINCT purchase_id, buyer_id, buyer_bucket, ordered_at, order_date FROM purchases
           WHERE buyer_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY buyer_id ORDER BY ordered_at ASC NULLS LAST, purchase_id) AS rn,
             count(*) OVER (PARTITION BY buyer_id) AS n FROM p)
SELECT r.buyer_id, r.purchase_id AS first_purchase_id, r.ordered_at AS first_order_datetime, r.n AS purchases,
       CAST(r.order_date - a.created_date AS INTEGER) AS days_to_first_purchase
FROM r LEFT JOIN accounts a ON a.user_id = r.buyer_id AND a.user_bucket = r.buyer_bucket
WHERE r.rn = 1
