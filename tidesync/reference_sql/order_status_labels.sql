-- Order status label of each order post; NULL for statuses that are not synced.
SELECT ID, post_status,
       CASE post_status WHEN 'wc-processing' THEN 'Processing' WHEN 'wc-on-hold' THEN 'On Hold'
                        WHEN 'wc-completed' THEN 'Completed' WHEN 'wc-refunded' THEN 'Refunded'
                        WHEN 'wc-cancelled' THEN 'Cancelled' END AS Order_Status
FROM posts WHERE post_type = 'shop_order'
