-- Order items whose order post does not exist.
SELECT i.order_item_id, i.order_id, i.order_item_type
FROM woocommerce_order_items i
WHERE NOT EXISTS (SELECT 1 FROM posts p WHERE p.ID = i.order_id)
