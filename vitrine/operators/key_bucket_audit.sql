-- Rows whose stored bucket is missing or disagrees with id modulo 10, per table and id column.
SELECT 'purchases' AS table_name, 'purchase_id' AS id_column, count(purchase_id) AS rows_checked,
       count(*) FILTER (WHERE purchase_id IS NOT NULL AND purchase_bucket IS NULL) AS null_bucket,
       count(*) FILTER (WHERE purchase_id IS NOT NULL AND purchase_bucket IS NOT NULL AND purchase_bucket <> purchase_id % 10) AS wrong_bucket
FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'buyer_id' AS id_column, count(buyer_id) AS rows_checked,
       count(*) FILTER (WHERE buyer_id IS NOT NULL AND buyer_bucket IS NULL) AS null_bucket,
       count(*) FILTER (WHERE buyer_id IS NOT NULL AND buyer_bucket IS NOT NULL AND buyer_bucket <> buyer_id % 10) AS wrong_bucket
FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'item_id' AS id_column, count(item_id) AS rows_checked,
       count(*) FILTER (WHERE item_id IS NOT NULL AND item_bucket IS NULL) AS null_bucket,
       count(*) FILTER (WHERE item_id IS NOT NULL AND item_bucket IS NOT NULL AND item_bucket <> item_id % 10) AS wrong_bucket
FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'extra_info.coupon_id' AS id_column, count(extra_info.coupon_id) AS rows_checked,
       count(*) FILTER (WHERE extra_info.coupon_id IS NOT NULL AND extra_info.coupon_bucket IS NULL) AS null_bucket,
       count(*) FILTER (WHERE extra_info.coupon_id IS NOT NULL AND extra_info.coupon_bucket IS NOT NULL AND extra_info.coupon_bucket <> extra_info.coupon_id % 10) AS wrong_bucket
FROM purchases
UNION ALL
SELECT 'purchase_history' AS table_name, 'buyer_id' AS id_column, count(buyer_id) AS rows_checked,
       count(*) FILTER (WHERE buyer_id IS NOT NULL AND buyer_bucket IS NULL) AS null_bucket,
       count(*) FILTER (WHERE buyer_id IS NOT NULL AND buyer_bucket IS NOT NULL AND buyer_bucket <> buyer_id % 10) AS wrong_bucket
FROM purchase_history
UNION ALL
SELECT 'product_items' AS table_name, 'item_id' AS id_column, count(item_id) AS rows_checked,
       count(*) FILTER (WHERE item_id IS NOT NULL AND item_bucket IS NULL) AS null_bucket,
       count(*) FILTER (WHERE item_id IS NOT NULL AND item_bucket IS NOT NULL AND item_bucket <> item_id % 10) AS wrong_bucket
FROM product_items
UNION ALL
SELECT 'product_items' AS table_name, 'product_id' AS id_column, count(product_id) AS rows_checked,
       count(*) FILTER (WHERE product_id IS NOT NULL AND product_bucket IS NULL) AS null_bucket,
       count(*) FILTER (WHERE product_id IS NOT NULL AND product_bucket IS NOT NULL AND product_bucket <> product_id % 10) AS wrong_bucket
FROM product_items
UNION ALL
SELECT 'product_items' AS table_name, 'subscription_id' AS id_column, count(subscription_id) AS rows_checked,
       count(*) FILTER (WHERE subscription_id IS NOT NULL AND subscription_bucket IS NULL) AS null_bucket,
       count(*) FILTER (WHERE subscription_id IS NOT NULL AND subscription_bucket IS NOT NULL AND subscription_bucket <> subscription_id % 10) AS wrong_bucket
FROM product_items
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS id_column, count(product_id) AS rows_checked,
       count(*) FILTER (WHERE product_id IS NOT NULL AND product_bucket IS NULL) AS null_bucket,
       count(*) FILTER (WHERE product_id IS NOT NULL AND product_bucket IS NOT NULL AND product_bucket <> product_id % 10) AS wrong_bucket
FROM products
UNION ALL
SELECT 'products' AS table_name, 'producer_id' AS id_column, count(producer_id) AS rows_checked,
       count(*) FILTER (WHERE producer_id IS NOT NULL AND producer_bucket IS NULL) AS null_bucket,
       count(*) FILTER (WHERE producer_id IS NOT NULL AND producer_bucket IS NOT NULL AND producer_bucket <> producer_id % 10) AS wrong_bucket
FROM products
UNION ALL
SELECT 'accounts' AS table_name, 'user_id' AS id_column, count(user_id) AS rows_checked,
       count(*) FILTER (WHERE user_id IS NOT NULL AND user_bucket IS NULL) AS null_bucket,
       count(*) FILTER (WHERE user_id IS NOT NULL AND user_bucket IS NOT NULL AND user_bucket <> user_id % 10) AS wrong_bucket
FROM accounts
UNION ALL
SELECT 'coupons' AS table_name, 'coupon_id' AS id_column, count(coupon_id) AS rows_checked,
       count(*) FILTER (WHERE coupon_id IS NOT NULL AND coupon_bucket IS NULL) AS null_bucket,
       count(*) FILTER (WHERE coupon_id IS NOT NULL AND coupon_bucket IS NOT NULL AND coupon_bucket <> coupon_id % 10) AS wrong_bucket
FROM coupons
UNION ALL
SELECT 'segment_history' AS table_name, 'user_id' AS id_column, count(user_id) AS rows_checked,
       count(*) FILTER (WHERE user_id IS NOT NULL AND user_bucket IS NULL) AS null_bucket,
       count(*) FILTER (WHERE user_id IS NOT NULL AND user_bucket IS NOT NULL AND user_bucket <> user_id % 10) AS wrong_bucket
FROM segment_history
