-- Row count, NULL keys and repeated keys per source table.
WITH k AS (
    SELECT 'wc_customer_lookup' AS table_name, CAST(customer_id AS VARCHAR) AS k FROM wc_customer_lookup
    UNION ALL SELECT 'usermeta', CAST(umeta_id AS VARCHAR) FROM usermeta
    UNION ALL SELECT 'posts', CAST(ID AS VARCHAR) FROM posts
    UNION ALL SELECT 'postmeta', CAST(meta_id AS VARCHAR) FROM postmeta
    UNION ALL SELECT 'woocommerce_order_items', CAST(order_item_id AS VARCHAR) FROM woocommerce_order_items
    UNION ALL SELECT 'woocommerce_order_itemmeta', CAST(meta_id AS VARCHAR) FROM woocommerce_order_itemmeta
    UNION ALL SELECT 'wc_product_meta_lookup', CAST(product_id AS VARCHAR) FROM wc_product_meta_lookup
    UNION ALL SELECT 'terms', CAST(term_id AS VARCHAR) FROM terms
    UNION ALL SELECT 'term_taxonomy', CAST(term_taxonomy_id AS VARCHAR) FROM term_taxonomy
    UNION ALL SELECT 'term_relationships',
                     CASE WHEN object_id IS NULL OR term_taxonomy_id IS NULL THEN NULL
                          ELSE CAST(object_id AS VARCHAR) || '/' || CAST(term_taxonomy_id AS VARCHAR) END
              FROM term_relationships
    UNION ALL SELECT 'trigger_table', CAST(trigger_id AS VARCHAR) FROM trigger_table
    UNION ALL SELECT 'crm_order_items', CAST(Order_Item_ID__c AS VARCHAR) FROM crm_order_items
), per_key AS (
    SELECT table_name, k, count(*) AS n FROM k GROUP BY table_name, k
)
SELECT table_name, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(coalesce(sum(CASE WHEN k IS NULL THEN n END), 0) AS BIGINT) AS null_keys,
       CAST(coalesce(sum(CASE WHEN k IS NOT NULL AND n > 1 THEN n END), 0) AS BIGINT) AS repeated_keys
FROM per_key GROUP BY table_name
