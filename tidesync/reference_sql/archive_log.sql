-- The log without processed rows dated before 2026.
SELECT trigger_id, id, created_at, operation, table_name, is_processed
FROM trigger_table WHERE NOT coalesce(is_processed AND created_at < DATE '2026-01-01', false)
