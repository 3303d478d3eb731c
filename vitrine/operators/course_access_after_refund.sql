WITH used AS (
  SELECT buyer_id, product_id, max(last_access_at) AS last_access_at FROM enrollments
  WHERE buyer_id IS NOT NULL AND product_id IS NOT NULL AND last_access_at IS NOT NULL GROUP BY ALL
), bought AS (
  SELECT DISTINCT p.purchase_id, p.buyer_id, i.product_id FROM purchases AS p
  JOIN product_items AS i ON i.item_id = p.item_id AND i.item_bucket = p.item_bucket
  JOIN products AS d ON d.product_id = i.product_id AND d.product_bucket = i.product_bucket
), then_ AS (
  SELECT u.buyer_id, u.product_id, u.last_access_at, h.status, h.updated_at,
    row_number() OVER (PARTITION BY u.buyer_id, u.product_id, b.purchase_id ORDER BY h.updated_at DESC, h.status NULLS LAST,
      h.buyer_id NULLS LAST, h.released_at NULLS LAST) AS place
  FROM used AS u JOIN bought AS b USING (buyer_id, product_id)
  JOIN purchase_history AS h ON h.purchase_id = b.purchase_id AND h.updated_at <= u.last_access_at
)
SELECT buyer_id AS user_buyer_id, product_id, last_access_at, count(*) AS purchases, max(updated_at) AS money_back_at
FROM then_ WHERE place = 1 GROUP BY ALL
HAVING count(*) = count(*) FILTER (upper(trim(status)) IN ('REFUNDED', 'CHARGEBACK'))
