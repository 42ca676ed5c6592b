-- Pending rows and age of the oldest pending change per routed table.
SELECT table_name, count(*) AS pending_rows, min(created_at) AS oldest_created_at,
       CAST(current_date - min(created_at) AS INTEGER) AS lag_days
FROM trigger_table
WHERE NOT is_processed
  AND table_name IN ('wc_customer_lookup', 'posts', 'woocommerce_order_items', 'term_taxonomy')
GROUP BY table_name
