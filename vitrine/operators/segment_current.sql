-- Each product's producer segment from the active snapshot.
SELECT p.product_id, p.producer_id, s.segment AS segmentation_final_name
FROM products p LEFT JOIN segment_history s
  ON s.is_active = 1 AND s.user_id = p.producer_id AND s.user_bucket = p.producer_bucket
