-- Products that no purchase reaches through its item.
SELECT pr.product_id, pr.producer_id, pr.created_at FROM products pr
WHERE NOT EXISTS (
  SELECT 1 FROM purchases p JOIN product_items i ON i.item_id = p.item_id AND i.item_bucket = p.item_bucket
  WHERE i.product_id = pr.product_id AND i.product_bucket = pr.product_bucket)
