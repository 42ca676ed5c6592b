-- Date, time-of-day and ISO renderings of post dates, no zone shift.
SELECT ID, strftime(post_date, '%Y-%m-%d') AS date_text, strftime(post_date, '%H:%M:%S') AS time_text,
       strftime(post_date, '%Y-%m-%dT%H:%M:%SZ') AS iso_text
FROM posts WHERE post_type IN ('shop_order', 'product', 'product_variation')
