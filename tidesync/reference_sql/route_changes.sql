-- Compacted pending keys fanned out to their handlers; NULL handler for unrouted tables.
WITH c AS (SELECT DISTINCT table_name, id FROM trigger_table WHERE NOT is_processed),
routes(table_name, handler) AS (VALUES
    ('wc_customer_lookup', 'members'),
    ('posts', 'orders'), ('posts', 'members_from_posts'), ('posts', 'new_products'), ('posts', 'updated_products'),
    ('woocommerce_order_items', 'order_items'), ('woocommerce_order_items', 'refunds'),
    ('term_taxonomy', 'teachers'))
SELECT c.table_name, c.id, r.handler
FROM c LEFT JOIN routes r ON r.table_name = c.table_name
