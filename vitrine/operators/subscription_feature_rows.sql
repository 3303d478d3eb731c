-- One row per feature of each purchase's matched subscription, or one NULL row.
WITH p AS (SELECT DISTINCT p.purchase_id, i.subscription_id, i.subscription_bucket FROM purchases p
           JOIN product_items i ON i.item_id = p.item_id AND i.item_bucket = p.item_bucket),
m AS (SELECT p.purchase_id, s.* FROM p LEFT JOIN subscriptions s
      ON s.subscription_id = p.subscription_id AND s.subscription_id % 10 = p.subscription_bucket)
SELECT purchase_id, subscription_id,
       unnest(CASE WHEN features IS NULL OR len(features) = 0 THEN [NULL::VARCHAR] ELSE features END)
         AS subscription_feature_type
FROM m
