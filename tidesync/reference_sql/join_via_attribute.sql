-- Customer of each order through the _customer_user text (trimmed, base-10 integer).
WITH o AS (
    SELECT p.ID, max(CASE WHEN m.meta_key = '_customer_user' THEN m.meta_value END) AS customer_user
    FROM posts p LEFT JOIN postmeta m ON m.post_id = p.ID
    WHERE p.post_type = 'shop_order'
    GROUP BY p.ID
), c AS (
    SELECT user_id, min(customer_id) AS Member_ID
    FROM wc_customer_lookup WHERE user_id IS NOT NULL AND user_id <> 0 GROUP BY user_id
)
SELECT o.ID, o.customer_user, c.Member_ID
FROM o
LEFT JOIN c ON c.user_id = CASE WHEN regexp_full_match(trim(o.customer_user), '[+-]?[0-9]+')
                                THEN TRY_CAST(trim(o.customer_user) AS BIGINT) END
