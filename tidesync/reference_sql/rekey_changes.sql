-- Customers whose membership posts have pending changes.
SELECT DISTINCT c.customer_id
FROM wc_customer_lookup c
JOIN posts p ON p.post_author = c.user_id AND p.post_type = 'wc_user_membership'
WHERE p.ID IN (SELECT id FROM trigger_table WHERE NOT is_processed AND table_name = 'posts')
