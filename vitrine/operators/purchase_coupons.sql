-- Coupon flag and discount of each purchase with an extra-info record.
WITH p AS (SELECT DISTINCT purchase_id, extra_info FROM purchases WHERE extra_info IS NOT NULL)
SELECT p.purchase_id, CASE WHEN c.coupon_id IS NOT NULL THEN 'has_coupon' ELSE 'no_coupon' END AS has_coupon,
       c.discount_value AS coupon_discount_value
FROM p LEFT JOIN coupons c ON c.coupon_id = p.extra_info.coupon_id AND c.coupon_bucket = p.extra_info.coupon_bucket
