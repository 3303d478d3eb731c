-- In-window purchases by the first required lookup of the feature table that fails.
WITH p AS (SELECT DISTINCT purchase_id, buyer_id, buyer_bucket, item_id, item_bucket, extra_info IS NOT NULL AS has_extra
           FROM purchases p WHERE p.released_at BETWEEN TIMESTAMP '2021-07-01 00:00:00' AND TIMESTAMP '2022-06-30 00:00:00' AND p.ordered_at >= TIMESTAMP '2021-07-01 00:00:00'),
j AS (SELECT p.*, i.item_id AS i_id, b.user_id AS b_id, b.created_at AS b_created, pr.product_id AS pr_id,
             o.user_id AS o_id
      FROM p
      LEFT JOIN product_items i ON i.item_id = p.item_id AND i.item_bucket = p.item_bucket
      LEFT JOIN accounts b ON b.user_id = p.buyer_id AND b.user_bucket = p.buyer_bucket
      LEFT JOIN products pr ON pr.product_id = i.product_id AND pr.product_bucket = i.product_bucket
      LEFT JOIN accounts o ON o.user_id = pr.producer_id AND o.user_bucket = pr.producer_bucket)
SELECT CASE WHEN i_id IS NULL THEN 'no_item' WHEN b_id IS NULL THEN 'no_buyer' WHEN pr_id IS NULL THEN 'no_product'
            WHEN NOT has_extra THEN 'no_extra_info' WHEN o_id IS NULL THEN 'no_producer'
            WHEN b_created < TIMESTAMP '2021-07-01 00:00:00' THEN 'not_new_buyer' ELSE 'kept' END AS reason,
       count(*) AS purchases
FROM j GROUP BY 1
