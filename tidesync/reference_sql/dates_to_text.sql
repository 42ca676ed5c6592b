-- Customer dates as yyyy-MM-dd text, also inside a struct and a list.
SELECT customer_id,
       strftime(date_registered, '%Y-%m-%d') AS registered,
       {'last_active': strftime(date_last_active, '%Y-%m-%d'), 'email': email} AS activity,
       [strftime(date_registered, '%Y-%m-%d'), strftime(date_last_active, '%Y-%m-%d')] AS dates
FROM wc_customer_lookup
