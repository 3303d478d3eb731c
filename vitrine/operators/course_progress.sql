-- Course progress of every linked buyer and product.
SELECT DISTINCT buyer_id AS user_buyer_id, product_id, coalesce(is_complete, false) AS is_course_complete,
       strftime(completed_at, '%Y-%m-%d %H:%M:%S') AS completion_course_date,
       strftime(joined_at, '%Y-%m-%d %H:%M:%S') AS join_course_date,
       status AS membership_status,
       strftime(last_access_at, '%Y-%m-%d %H:%M:%S') AS last_access
FROM enrollments WHERE buyer_id IS NOT NULL AND product_id IS NOT NULL
