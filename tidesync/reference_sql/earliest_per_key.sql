-- First membership start text per member over all their memberships.
SELECT p.post_author, min(m.meta_value) AS first_start_date
FROM posts p
JOIN postmeta m ON m.post_id = p.ID
WHERE p.post_type = 'wc_user_membership' AND m.meta_key = '_start_date' AND m.meta_value IS NOT NULL
GROUP BY p.post_author
