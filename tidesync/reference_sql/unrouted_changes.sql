-- Pending rows of tables no handler reads.
SELECT table_name, count(*) AS pending_rows, count(DISTINCT id) AS distinct_ids,
       min(trigger_id) AS first_trigger_id, max(trigger_id) AS last_trigger_id,
       min(created_at) AS oldest_created_at
FROM trigger_table
WHERE NOT is_processed
  AND table_name NOT IN ('wc_customer_lookup', 'posts', 'woocommerce_order_items', 'term_taxonomy')
GROUP BY table_name
