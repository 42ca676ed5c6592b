-- Compacted pending change per key, as the stream's final state.
SELECT table_name, id, max(trigger_id) AS trigger_id,
       CASE WHEN bool_or(operation = 'INSERT') THEN 'INSERT' ELSE 'UPDATE' END AS operation,
       count(*) AS n_changes
FROM trigger_table
WHERE NOT is_processed
GROUP BY table_name, id
