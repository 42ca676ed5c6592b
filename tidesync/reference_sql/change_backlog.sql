-- Pending backlog per table and log day.
SELECT table_name, created_at, count(*) AS pending_rows, count(DISTINCT id) AS distinct_ids,
       min(trigger_id) AS first_trigger_id
FROM trigger_table
WHERE NOT is_processed
GROUP BY table_name, created_at
