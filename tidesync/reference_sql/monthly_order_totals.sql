-- Synced orders per month and status: counts and summed cleaned total.
WITH orders AS (
WITH o AS (
    SELECT p.ID, p.post_date, p.post_status, p.post_excerpt,
           max(CASE WHEN m.meta_key = '_transaction_id' THEN m.meta_value END) AS transaction_id,
           max(CASE WHEN m.meta_key = '_created_via' THEN m.meta_value END) AS created_via,
           max(CASE WHEN m.meta_key = '_payment_method' THEN m.meta_value END) AS payment_method,
           max(CASE WHEN m.meta_key = '_order_total' THEN m.meta_value END) AS order_total,
           max(CASE WHEN m.meta_key = '_customer_user' THEN m.meta_value END) AS customer_user
    FROM posts p LEFT JOIN postmeta m ON m.post_id = p.ID
    WHERE p.post_type = 'shop_order'
      AND p.post_status IN ('wc-processing', 'wc-on-hold', 'wc-completed', 'wc-refunded', 'wc-cancelled')
    GROUP BY p.ID, p.post_date, p.post_status, p.post_excerpt
), c AS (
    SELECT user_id, min(customer_id) AS Member_ID
    FROM wc_customer_lookup WHERE user_id IS NOT NULL AND user_id <> 0 GROUP BY user_id
)
SELECT o.ID AS Order_Number, c.Member_ID,
       strftime(o.post_date, '%Y-%m-%dT%H:%M:%SZ') AS Order_Date,
       strftime(o.post_date, '%Y-%m-%d') AS Completed_Date,
       CASE o.post_status WHEN 'wc-processing' THEN 'Processing' WHEN 'wc-on-hold' THEN 'On Hold'
                WHEN 'wc-completed' THEN 'Completed' WHEN 'wc-refunded' THEN 'Refunded'
                WHEN 'wc-cancelled' THEN 'Cancelled' END AS Order_Status,
       o.post_excerpt AS Customer_Note, o.transaction_id AS Transaction_ID, o.created_via AS Source,
       o.payment_method AS Payment_Method,
       CAST(CASE WHEN o.order_total IS NULL
                  OR NOT regexp_full_match(trim(o.order_total), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN NULL
             WHEN TRY_CAST(trim(o.order_total) AS DECIMAL(38, 10)) IS NULL
             THEN CASE WHEN TRY_CAST(trim(o.order_total) AS DOUBLE) > 0 THEN 99999999999999.99 ELSE -99999999999999.99 END
             ELSE least(greatest(
                  CASE WHEN TRY_CAST(trim(o.order_total) AS DECIMAL(38, 10)) * 100
                            - floor(TRY_CAST(trim(o.order_total) AS DECIMAL(38, 10)) * 100) = 0.5
                       THEN CAST(CASE WHEN CAST(floor(TRY_CAST(trim(o.order_total) AS DECIMAL(38, 10)) * 100) AS HUGEINT) % 2 = 0
                                      THEN floor(TRY_CAST(trim(o.order_total) AS DECIMAL(38, 10)) * 100)
                                      ELSE floor(TRY_CAST(trim(o.order_total) AS DECIMAL(38, 10)) * 100) + 1 END
                                 AS DECIMAL(38, 2)) / 100
                       ELSE round(TRY_CAST(trim(o.order_total) AS DECIMAL(38, 10)), 2) END,
                  -99999999999999.99), 99999999999999.99) END AS DECIMAL(16, 2)) AS Order_Total_Value
FROM o
LEFT JOIN c ON c.user_id = CASE WHEN regexp_full_match(trim(o.customer_user), '[+-]?[0-9]+')
                                THEN TRY_CAST(trim(o.customer_user) AS BIGINT) END
)
SELECT substr(Completed_Date, 1, 7) AS month, Order_Status, count(*) AS n_orders,
       count(Order_Total_Value) AS n_with_total, CAST(sum(Order_Total_Value) AS DECIMAL(20, 2)) AS total_value
FROM orders
GROUP BY substr(Completed_Date, 1, 7), Order_Status
