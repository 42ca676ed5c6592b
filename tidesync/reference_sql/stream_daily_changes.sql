-- Logged changes per day and table, processed or not.
SELECT created_at, table_name, count(*) AS n_rows,
       count(*) FILTER (WHERE operation = 'INSERT') AS n_inserts,
       count(DISTINCT id) AS distinct_ids
FROM trigger_table
GROUP BY created_at, table_name
