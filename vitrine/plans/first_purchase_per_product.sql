-- Earliest purchase of each product over all history.
WITH pp AS (SELECT DISTINCT p.purchase_id, p.ordered_at, pr.product_id FROM purchases p
  JOIN product_items i ON i.item_id = p.item_id AND i.item_bucket = p.item_bucket
  JOIN products pr ON pr.product_id = i.product_id AND pr.product_bucket = i.product_bucket),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY ordered_at ASC NULLS LAST, purchase_id) AS rn FROM pp)
SELECT purchase_id, product_id, ordered_at AS purchase_order_datetime FROM r WHERE rn = 1
