-- The log after acknowledging the routed tables up to the greatest sequence minus 1000.
SELECT trigger_id,
       is_processed OR (trigger_id <= (SELECT max(trigger_id) - 1000 FROM trigger_table)
                        AND table_name IN ('wc_customer_lookup', 'posts', 'woocommerce_order_items',
                                           'term_taxonomy')) AS is_processed
FROM trigger_table
