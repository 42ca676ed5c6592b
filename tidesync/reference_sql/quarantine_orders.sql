-- Orders the sync drops (status) or cannot load (unparseable total).
WITH o AS (
    SELECT p.ID, p.post_status, max(CASE WHEN m.meta_key = '_order_total' THEN m.meta_value END) AS raw
    FROM posts p LEFT JOIN postmeta m ON m.post_id = p.ID
    WHERE p.post_type = 'shop_order' GROUP BY p.ID, p.post_status
), r AS (
    SELECT ID, post_status,
           CASE WHEN post_status NOT IN ('wc-processing', 'wc-on-hold', 'wc-completed', 'wc-refunded', 'wc-cancelled')
                THEN 'status'
                WHEN raw IS NOT NULL
                     AND NOT regexp_full_match(trim(raw), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN 'total' END AS reason
    FROM o
)
SELECT ID, post_status, reason FROM r WHERE reason IS NOT NULL
