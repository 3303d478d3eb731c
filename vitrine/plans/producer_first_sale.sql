-- First sale, products sold and purchases per producer.
WITH pp AS (SELECT DISTINCT p.purchase_id, p.ordered_at, pr.product_id, pr.producer_id FROM purchases p
  JOIN product_items i ON i.item_id = p.item_id AND i.item_bucket = p.item_bucket
  JOIN products pr ON pr.product_id = i.product_id AND pr.product_bucket = i.product_bucket
  WHERE pr.producer_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY producer_id ORDER BY ordered_at ASC NULLS LAST, purchase_id) AS rn,
             count(DISTINCT product_id) OVER (PARTITION BY producer_id) AS products_sold,
             count(DISTINCT purchase_id) OVER (PARTITION BY producer_id) AS purchases FROM pp)
SELECT producer_id, purchase_id AS first_purchase_id, ordered_at AS first_sale_at, products_sold, purchases
FROM r WHERE rn = 1
