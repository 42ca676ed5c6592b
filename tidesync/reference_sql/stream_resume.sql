-- The log after draining: every row of a routed table is processed, others unchanged.
SELECT trigger_id,
       is_processed OR table_name IN ('wc_customer_lookup', 'posts', 'woocommerce_order_items',
                                      'term_taxonomy') AS is_processed
FROM trigger_table
