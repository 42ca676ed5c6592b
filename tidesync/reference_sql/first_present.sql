-- Street and landmark: billing attribute if present (even ""), else shipping.
WITH latest AS (
    SELECT user_id, meta_key, meta_value
    FROM (SELECT user_id, meta_key, meta_value,
                 row_number() OVER (PARTITION BY user_id, meta_key ORDER BY umeta_id DESC) AS rn
          FROM usermeta
          WHERE meta_key IN ('billing_address_1', 'billing_address_2', 'shipping_address_1', 'shipping_address_2'))
    WHERE rn = 1
), w AS (
    SELECT user_id,
           max(CASE WHEN meta_key = 'billing_address_1' THEN meta_value END) AS b1,
           max(CASE WHEN meta_key = 'billing_address_2' THEN meta_value END) AS b2,
           max(CASE WHEN meta_key = 'shipping_address_1' THEN meta_value END) AS s1,
           max(CASE WHEN meta_key = 'shipping_address_2' THEN meta_value END) AS s2
    FROM latest GROUP BY user_id
)
SELECT c.customer_id, coalesce(w.b1, w.s1) AS Street, coalesce(w.b2, w.s2) AS Landmark
FROM wc_customer_lookup c LEFT JOIN w ON w.user_id = c.user_id
WHERE c.user_id IS NOT NULL
