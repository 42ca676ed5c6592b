-- One pending change per (table_name, id).
SELECT table_name, id, max(trigger_id) AS trigger_id, max(created_at) AS created_at,
       CASE WHEN bool_or(operation = 'INSERT') THEN 'INSERT' ELSE 'UPDATE' END AS operation,
       count(*) AS n_changes
FROM trigger_table
WHERE NOT is_processed
GROUP BY table_name, id
