-- Order attributes, one wide row per order post; greatest text per key, NULLs ignored.
SELECT p.ID,
       max(CASE WHEN m.meta_key = '_transaction_id' THEN m.meta_value END) AS transaction_id,
       max(CASE WHEN m.meta_key = '_created_via' THEN m.meta_value END) AS created_via,
       max(CASE WHEN m.meta_key = '_payment_method' THEN m.meta_value END) AS payment_method,
       max(CASE WHEN m.meta_key = '_order_total' THEN m.meta_value END) AS order_total,
       max(CASE WHEN m.meta_key = '_customer_user' THEN m.meta_value END) AS customer_user
FROM posts p
LEFT JOIN postmeta m ON m.post_id = p.ID
WHERE p.post_type = 'shop_order'
GROUP BY p.ID
