-- Attribute keys written more than once for one owner.
SELECT 'usermeta' AS table_name, user_id AS owner_id, meta_key, count(*) AS n_rows,
       count(DISTINCT meta_value) + max(CASE WHEN meta_value IS NULL THEN 1 ELSE 0 END) AS n_values
FROM usermeta GROUP BY user_id, meta_key HAVING count(*) > 1
UNION ALL
SELECT 'postmeta', post_id, meta_key, count(*),
       count(DISTINCT meta_value) + max(CASE WHEN meta_value IS NULL THEN 1 ELSE 0 END)
FROM postmeta GROUP BY post_id, meta_key HAVING count(*) > 1
UNION ALL
SELECT 'woocommerce_order_itemmeta', order_item_id, meta_key, count(*),
       count(DISTINCT meta_value) + max(CASE WHEN meta_value IS NULL THEN 1 ELSE 0 END)
FROM woocommerce_order_itemmeta GROUP BY order_item_id, meta_key HAVING count(*) > 1
