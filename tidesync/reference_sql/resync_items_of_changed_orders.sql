-- Sale-line records of orders with pending post changes.
WITH item_latest AS (
    SELECT order_item_id, meta_key, meta_value
    FROM (SELECT order_item_id, meta_key, meta_value,
                 row_number() OVER (PARTITION BY order_item_id, meta_key ORDER BY meta_id DESC) AS rn
          FROM woocommerce_order_itemmeta
          WHERE meta_key IN ('_qty', '_line_subtotal', '_line_total', '_product_id', '_variation_id',
                             '_refunded_item_id'))
    WHERE rn = 1
), item_attrs AS (
    SELECT order_item_id,
           max(CASE WHEN meta_key = '_qty' THEN 1 END) AS has_qty,
           max(CASE WHEN meta_key = '_qty' THEN meta_value END) AS qty,
           max(CASE WHEN meta_key = '_line_subtotal' THEN 1 END) AS has_line_subtotal,
           max(CASE WHEN meta_key = '_line_subtotal' THEN meta_value END) AS line_subtotal,
           max(CASE WHEN meta_key = '_line_total' THEN 1 END) AS has_line_total,
           max(CASE WHEN meta_key = '_line_total' THEN meta_value END) AS line_total,
           max(CASE WHEN meta_key = '_product_id' THEN meta_value END) AS product_id,
           max(CASE WHEN meta_key = '_variation_id' THEN meta_value END) AS variation_id,
           max(CASE WHEN meta_key = '_refunded_item_id' THEN meta_value END) AS refunded_item_id
    FROM item_latest GROUP BY order_item_id
), lines AS (
    SELECT i.order_item_id, i.order_id, CASE WHEN a.has_qty IS NULL THEN '0' ELSE a.qty END AS qty,
           CASE WHEN a.has_line_subtotal IS NULL THEN '0' ELSE a.line_subtotal END AS line_subtotal,
           CASE WHEN a.has_line_total IS NULL THEN '0' ELSE a.line_total END AS line_total, a.product_id, a.variation_id,
           a.refunded_item_id
    FROM woocommerce_order_items i LEFT JOIN item_attrs a ON a.order_item_id = i.order_item_id
    WHERE i.order_item_type = 'line_item'
), refund_lines AS (
    SELECT order_item_id,
           CAST(trim(refunded_item_id) AS BIGINT) AS refunded_item_id,
           TRY_CAST(qty AS DECIMAL(16, 2)) AS q, TRY_CAST(line_total AS DECIMAL(16, 2)) AS t
    FROM lines
    WHERE refunded_item_id IS NOT NULL AND regexp_full_match(trim(refunded_item_id), '[+-]?[0-9]+')
), refund_state AS (
    SELECT r.refunded_item_id AS Order_Item_ID,
           CAST(coalesce((SELECT TRY_CAST(l.qty AS DECIMAL(16, 2)) FROM lines l
                          WHERE l.order_item_id = r.refunded_item_id), 0)
                + sum(coalesce(r.q, 0)) AS DECIMAL(16, 2)) AS Item_Quantity,
           CAST(abs(sum(coalesce(r.t, 0))) AS DECIMAL(16, 2)) AS Refund_Amount,
           count(*) AS n_refunds,
           'Refunded' AS Order_Item_Status
    FROM refund_lines r GROUP BY r.refunded_item_id
)
SELECT l.order_item_id AS Order_Item_ID, l.order_id AS Parent_Order_Number,
       CASE p.post_status WHEN 'wc-processing' THEN 'Processing' WHEN 'wc-on-hold' THEN 'On Hold'
                WHEN 'wc-completed' THEN 'Completed' WHEN 'wc-refunded' THEN 'Refunded'
                WHEN 'wc-cancelled' THEN 'Cancelled' END AS Order_Item_Status,
       TRY_CAST(l.qty AS DECIMAL(16, 2)) AS Item_Quantity,
       TRY_CAST(l.line_total AS DECIMAL(16, 2)) AS Cost,
       TRY_CAST(l.line_total AS DECIMAL(16, 2)) AS Item_Cost,
       TRY_CAST(l.line_subtotal AS DECIMAL(16, 2)) AS Revenue,
       CASE WHEN l.variation_id IS NOT NULL AND l.variation_id <> '0' THEN l.variation_id ELSE l.product_id END
           AS Original_Product_ID,
       'shop-sync - ' || strftime(current_date, '%Y-%m-%d') AS Source,
       false AS Legacy_Flag
FROM lines l JOIN posts p ON p.ID = l.order_id
WHERE l.refunded_item_id IS NULL
  AND p.post_type = 'shop_order' AND l.order_id IN (SELECT id FROM trigger_table WHERE NOT is_processed AND table_name = 'posts')
