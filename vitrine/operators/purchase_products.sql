-- Each purchase resolved to item, product and producer.
SELECT DISTINCT p.purchase_id, p.item_id, i.product_id, pr.producer_id, i.subscription_id
FROM purchases p
JOIN product_items i ON i.item_id = p.item_id AND i.item_bucket = p.item_bucket
JOIN products pr ON pr.product_id = i.product_id AND pr.product_bucket = i.product_bucket
