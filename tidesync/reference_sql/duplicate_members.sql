-- E-mail addresses that several customer rows share, ignoring case and outer spaces.
SELECT lower(trim(email, ' ')) AS email, list(customer_id ORDER BY customer_id) AS customer_ids
FROM wc_customer_lookup WHERE trim(email, ' ') <> ''
GROUP BY lower(trim(email, ' ')) HAVING count(*) > 1
