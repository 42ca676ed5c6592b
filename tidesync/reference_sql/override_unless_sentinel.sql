-- Product id of a line: the variation unless it is "0" or missing.
WITH latest AS (
    SELECT order_item_id, meta_key, meta_value
    FROM (SELECT order_item_id, meta_key, meta_value,
                 row_number() OVER (PARTITION BY order_item_id, meta_key ORDER BY meta_id DESC) AS rn
          FROM woocommerce_order_itemmeta WHERE meta_key IN ('_product_id', '_variation_id'))
    WHERE rn = 1
), w AS (
    SELECT order_item_id,
           max(CASE WHEN meta_key = '_product_id' THEN meta_value END) AS product_id,
           max(CASE WHEN meta_key = '_variation_id' THEN meta_value END) AS variation_id
    FROM latest GROUP BY order_item_id
)
SELECT i.order_item_id,
       CASE WHEN w.variation_id IS NOT NULL AND w.variation_id <> '0' THEN w.variation_id ELSE w.product_id END
           AS Original_Product_ID
FROM woocommerce_order_items i LEFT JOIN w ON w.order_item_id = i.order_item_id
WHERE i.order_item_type = 'line_item'
