-- Sorted item ids per order, repeats kept.
SELECT order_id, list_sort(list(order_item_id)) AS item_ids, count(*) AS n_items
FROM woocommerce_order_items
GROUP BY order_id
