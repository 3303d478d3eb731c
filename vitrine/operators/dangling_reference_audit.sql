-- References, by id, that point to no row of their target table.
WITH p AS (SELECT DISTINCT purchase_id, buyer_id, item_id, extra_info, parent_id FROM purchases)
SELECT 'purchase_buyer' AS check_name, count(*) AS dangling FROM p
  WHERE buyer_id IS NOT NULL AND buyer_id NOT IN (SELECT user_id FROM accounts WHERE user_id IS NOT NULL)
UNION ALL SELECT 'purchase_item', count(*) FROM p
  WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM product_items WHERE item_id IS NOT NULL)
UNION ALL SELECT 'purchase_coupon', count(*) FROM p
  WHERE extra_info.coupon_id IS NOT NULL
    AND extra_info.coupon_id NOT IN (SELECT coupon_id FROM coupons WHERE coupon_id IS NOT NULL)
UNION ALL SELECT 'bump_parent', count(*) FROM p
  WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT purchase_id FROM purchases WHERE purchase_id IS NOT NULL)
UNION ALL SELECT 'item_product', count(*) FROM product_items
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL SELECT 'item_subscription', count(*) FROM product_items
  WHERE subscription_id IS NOT NULL
    AND subscription_id NOT IN (SELECT subscription_id FROM subscriptions WHERE subscription_id IS NOT NULL)
UNION ALL SELECT 'product_producer', count(*) FROM products
  WHERE producer_id IS NOT NULL AND producer_id NOT IN (SELECT user_id FROM accounts WHERE user_id IS NOT NULL)
