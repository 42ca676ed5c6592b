-- Member records with every value as text and NULL as "".
WITH members AS (
WITH s(code, name) AS (VALUES
    ('AL', 'Alabama'), ('AK', 'Alaska'), ('AZ', 'Arizona'), ('AR', 'Arkansas'), ('CA', 'California'),
    ('CO', 'Colorado'), ('CT', 'Connecticut'), ('DE', 'Delaware'), ('DC', 'District of Columbia'),
    ('FL', 'Florida'), ('GA', 'Georgia'), ('HI', 'Hawaii'), ('ID', 'Idaho'), ('IL', 'Illinois'),
    ('IN', 'Indiana'), ('IA', 'Iowa'), ('KS', 'Kansas'), ('KY', 'Kentucky'), ('LA', 'Louisiana'),
    ('ME', 'Maine'), ('MD', 'Maryland'), ('MA', 'Massachusetts'), ('MI', 'Michigan'), ('MN', 'Minnesota'),
    ('MS', 'Mississippi'), ('MO', 'Missouri'), ('MT', 'Montana'), ('NE', 'Nebraska'), ('NV', 'Nevada'),
    ('NH', 'New Hampshire'), ('NJ', 'New Jersey'), ('NM', 'New Mexico'), ('NY', 'New York'),
    ('NC', 'North Carolina'), ('ND', 'North Dakota'), ('OH', 'Ohio'), ('OK', 'Oklahoma'), ('OR', 'Oregon'),
    ('PA', 'Pennsylvania'), ('RI', 'Rhode Island'), ('SC', 'South Carolina'), ('SD', 'South Dakota'),
    ('TN', 'Tennessee'), ('TX', 'Texas'), ('UT', 'Utah'), ('VT', 'Vermont'), ('VA', 'Virginia'),
    ('WA', 'Washington'), ('WV', 'West Virginia'), ('WI', 'Wisconsin'), ('WY', 'Wyoming')), um AS (
    SELECT user_id, meta_key, meta_value
    FROM (SELECT user_id, meta_key, meta_value,
                 row_number() OVER (PARTITION BY user_id, meta_key ORDER BY umeta_id DESC) AS rn
          FROM usermeta
          WHERE meta_key IN ('billing_phone', 'billing_address_1', 'billing_address_2', 'shipping_address_1',
                             'shipping_address_2'))
    WHERE rn = 1
), ua AS (
    SELECT user_id,
           max(CASE WHEN meta_key = 'billing_phone' THEN meta_value END) AS phone,
           max(CASE WHEN meta_key = 'billing_address_1' THEN meta_value END) AS b1,
           max(CASE WHEN meta_key = 'billing_address_2' THEN meta_value END) AS b2,
           max(CASE WHEN meta_key = 'shipping_address_1' THEN meta_value END) AS s1,
           max(CASE WHEN meta_key = 'shipping_address_2' THEN meta_value END) AS s2
    FROM um GROUP BY user_id
), active AS (
    SELECT post_author, ID AS active_id, post_parent AS plan_id
    FROM (SELECT post_author, ID, post_parent,
                 row_number() OVER (PARTITION BY post_author ORDER BY ID DESC) AS rn
          FROM posts WHERE post_status = 'wcm-active')
    WHERE rn = 1
), end_date AS (
    SELECT post_id, meta_value AS end_text
    FROM (SELECT post_id, meta_value, row_number() OVER (PARTITION BY post_id ORDER BY meta_id DESC) AS rn
          FROM postmeta WHERE meta_key = '_end_date')
    WHERE rn = 1
), since AS (
    SELECT p.post_author, min(m.meta_value) AS first_start
    FROM posts p JOIN postmeta m ON m.post_id = p.ID
    WHERE p.post_type = 'wc_user_membership' AND m.meta_key = '_start_date' AND m.meta_value IS NOT NULL
    GROUP BY p.post_author
)
SELECT c.customer_id AS Member_ID, c.first_name AS First_Name, c.last_name AS Last_Name, c.email AS Email,
       c.city AS City, c.postcode AS Zipcode, s.name AS State,
       ua.phone AS Primary_Phone, coalesce(ua.b1, ua.s1) AS Street, coalesce(ua.b2, ua.s2) AS Landmark,
       CASE WHEN a.active_id IS NULL THEN 'Guest' ELSE CASE a.plan_id WHEN 411 THEN 'Active Member' WHEN 6510 THEN 'Active Member - Emeritus'
          WHEN 6511 THEN 'Active Member - Out of Town' WHEN 6514 THEN 'Active Member - Senior'
          WHEN 7478 THEN 'Active Member - Staff' WHEN 413 THEN 'Guest'
          WHEN 412 THEN 'Guests with Provisional Status (GPS)' WHEN 7472 THEN 'Leave of Absence (LOA)'
          WHEN 7384 THEN 'Resigned - Good' WHEN 7385 THEN 'Resigned - Bad' WHEN 7386 THEN 'Deceased' END END AS Plan,
       e.end_text AS Membership_Expiration,
       since.first_start AS Member_Since,
       'Active' AS Member_Status,
       'shop-sync - ' || strftime(current_date, '%Y-%m-%d') AS Source
FROM wc_customer_lookup c
LEFT JOIN s ON s.code = c.state
LEFT JOIN ua ON ua.user_id = c.user_id
LEFT JOIN active a ON a.post_author = c.user_id
LEFT JOIN end_date e ON e.post_id = a.active_id
LEFT JOIN since ON since.post_author = c.user_id
WHERE true
)
SELECT coalesce(CAST(Member_ID AS VARCHAR), '') AS Member_ID,
       coalesce(CAST(First_Name AS VARCHAR), '') AS First_Name,
       coalesce(CAST(Last_Name AS VARCHAR), '') AS Last_Name,
       coalesce(CAST(Email AS VARCHAR), '') AS Email,
       coalesce(CAST(City AS VARCHAR), '') AS City,
       coalesce(CAST(Zipcode AS VARCHAR), '') AS Zipcode,
       coalesce(CAST(State AS VARCHAR), '') AS State,
       coalesce(CAST(Primary_Phone AS VARCHAR), '') AS Primary_Phone,
       coalesce(CAST(Street AS VARCHAR), '') AS Street,
       coalesce(CAST(Landmark AS VARCHAR), '') AS Landmark,
       coalesce(CAST(Plan AS VARCHAR), '') AS Plan,
       coalesce(CAST(Membership_Expiration AS VARCHAR), '') AS Membership_Expiration,
       coalesce(CAST(Member_Since AS VARCHAR), '') AS Member_Since,
       coalesce(CAST(Member_Status AS VARCHAR), '') AS Member_Status,
       coalesce(CAST(Source AS VARCHAR), '') AS Source
FROM members
