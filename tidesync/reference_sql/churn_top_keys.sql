-- The twenty most logged keys.
WITH c AS (
    SELECT table_name, id, count(*) AS n_rows, count(*) FILTER (WHERE NOT is_processed) AS n_pending
    FROM trigger_table GROUP BY table_name, id
)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, table_name, id) AS INTEGER) AS rank,
       table_name, id, n_rows, n_pending
FROM c
ORDER BY n_rows DESC, table_name, id
LIMIT 20
