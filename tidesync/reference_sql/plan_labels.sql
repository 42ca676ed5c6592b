-- Plan label of each membership post.
WITH plans(plan_id, label) AS (VALUES
    (411, 'Active Member'), (6510, 'Active Member - Emeritus'), (6511, 'Active Member - Out of Town'),
    (6514, 'Active Member - Senior'), (7478, 'Active Member - Staff'), (413, 'Guest'),
    (412, 'Guests with Provisional Status (GPS)'), (7472, 'Leave of Absence (LOA)'),
    (7384, 'Resigned - Good'), (7385, 'Resigned - Bad'), (7386, 'Deceased'))
SELECT p.ID, p.post_parent, plans.label AS Plan
FROM posts p LEFT JOIN plans ON plans.plan_id = p.post_parent
WHERE p.post_type = 'wc_user_membership'
