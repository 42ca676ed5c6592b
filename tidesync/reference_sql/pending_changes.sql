-- Unprocessed log rows of the customer table.
SELECT trigger_id, id, created_at, operation, table_name, is_processed
FROM trigger_table
WHERE NOT is_processed AND table_name = 'wc_customer_lookup'
