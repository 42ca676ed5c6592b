-- Pending log rows of routed tables whose key does not exist.
SELECT t.trigger_id, t.table_name, t.id, t.operation
FROM trigger_table t
WHERE NOT t.is_processed AND (
       (t.table_name = 'wc_customer_lookup' AND NOT EXISTS (SELECT 1 FROM wc_customer_lookup c WHERE c.customer_id = t.id))
    OR (t.table_name = 'posts' AND NOT EXISTS (SELECT 1 FROM posts p WHERE p.ID = t.id))
    OR (t.table_name = 'woocommerce_order_items'
        AND NOT EXISTS (SELECT 1 FROM woocommerce_order_items i WHERE i.order_item_id = t.id))
    OR (t.table_name = 'term_taxonomy' AND NOT EXISTS (SELECT 1 FROM term_taxonomy x WHERE x.term_id = t.id)))
