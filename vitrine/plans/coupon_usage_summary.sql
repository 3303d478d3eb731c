-- Purchases, buyers and stated discount total per used coupon.
WITH p AS (SELECT DISTINCT purchase_id, buyer_id, extra_info FROM purchases)
SELECT c.coupon_id, c.coupon_code, count(DISTINCT p.purchase_id) AS purchases, count(DISTINCT p.buyer_id) AS buyers,
       CAST(c.discount_value * count(DISTINCT p.purchase_id) AS DECIMAL(38,2)) AS discount_total
FROM p JOIN coupons c ON c.coupon_id = p.extra_info.coupon_id AND c.coupon_bucket = p.extra_info.coupon_bucket
GROUP BY c.coupon_id, c.coupon_code, c.discount_value
