-- Paid places per class and member, or e-mail address of a guest, refunds deducted.
WITH RECURSIVE item_latest AS (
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
), links AS (
    SELECT p.ID, p.post_parent FROM posts p
    WHERE p.post_parent <> 0 AND EXISTS (SELECT 1 FROM posts q WHERE q.ID = p.post_parent)
), walk(ID, cur, depth) AS (
    SELECT ID, ID, 0 FROM posts WHERE post_type IN ('product', 'product_variation')
    UNION ALL
    SELECT w.ID, l.post_parent, w.depth + 1
    FROM walk w JOIN links l ON l.ID = w.cur
    WHERE w.depth <= (SELECT count(*) FROM links)
), ends AS (
    SELECT w.ID, w.cur, w.depth FROM walk w WHERE NOT EXISTS (SELECT 1 FROM links l WHERE l.ID = w.cur)
), sales AS (
    SELECT l.order_item_id, l.order_id, e.cur AS root_id,
           coalesce(CASE WHEN r.Order_Item_ID IS NOT NULL THEN r.Item_Quantity ELSE TRY_CAST(l.qty AS DECIMAL(16, 2)) END, 0)
               AS places,
           coalesce(TRY_CAST(l.line_total AS DECIMAL(16, 2)), 0) - coalesce(r.Refund_Amount, 0) AS income
    FROM lines l
    JOIN posts p ON p.ID = l.order_id AND p.post_type = 'shop_order' AND p.post_status IN ('wc-processing', 'wc-completed')
    LEFT JOIN refund_state r ON r.Order_Item_ID = l.order_item_id
    LEFT JOIN ends e ON e.ID = TRY_CAST(trim(
        CASE WHEN l.variation_id IS NOT NULL AND l.variation_id <> '0' THEN l.variation_id ELSE l.product_id END) AS BIGINT)
    WHERE l.refunded_item_id IS NULL
), attributes AS (
    SELECT post_id, max(meta_value) FILTER (meta_key = '_customer_user') AS user_text,
           max(meta_value) FILTER (meta_key = '_billing_email') AS email
    FROM postmeta GROUP BY post_id
), holders AS (
    SELECT p.ID AS order_id, c.customer_id AS Member_ID,
           CASE WHEN c.customer_id IS NULL THEN nullif(lower(trim(a.email)), '') END AS guest_email
    FROM posts p LEFT JOIN attributes a ON a.post_id = p.ID
    LEFT JOIN wc_customer_lookup c ON c.user_id = TRY_CAST(trim(a.user_text) AS BIGINT) AND c.user_id <> 0
    WHERE p.post_type = 'shop_order'
), classes AS (
    SELECT object_id FROM term_relationships WHERE term_taxonomy_id IN (23, 27, 42, 64, 111, 192, 256)
    GROUP BY object_id HAVING max(term_taxonomy_id) = 23
)
SELECT s.root_id AS Product_Identifier, p.post_title AS Name, h.Member_ID, h.guest_email,
       CAST(sum(s.places) AS DECIMAL(26, 2)) AS places
FROM sales s JOIN classes c ON c.object_id = s.root_id JOIN posts p ON p.ID = s.root_id JOIN holders h USING (order_id)
GROUP BY ALL HAVING sum(s.places) > 0
