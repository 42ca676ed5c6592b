-- Membership posts whose author is no customer's user id.
SELECT p.ID, p.post_author, p.post_status, p.post_parent
FROM posts p
WHERE p.post_type = 'wc_user_membership'
  AND NOT EXISTS (SELECT 1 FROM wc_customer_lookup c WHERE c.user_id = p.post_author)
