-- Least membership start text for every customer with at least one.
SELECT c.customer_id AS Member_ID, min(m.meta_value) AS Member_Since
FROM wc_customer_lookup c
JOIN posts p ON p.post_author = c.user_id AND p.post_type = 'wc_user_membership'
JOIN postmeta m ON m.post_id = p.ID AND m.meta_key = '_start_date' AND m.meta_value IS NOT NULL
GROUP BY c.customer_id
