-- The CRM's members after the latest edits of phone and address.
WITH latest AS (
    SELECT user_id, meta_key, arg_max(coalesce(meta_value, ''), umeta_id) AS value
    FROM usermeta
    WHERE meta_key IN ('billing_phone', 'billing_address_1', 'billing_address_2', 'shipping_address_1', 'shipping_address_2')
    GROUP BY user_id, meta_key
), edits AS (
    SELECT c.customer_id AS id,
           bool_or(meta_key = 'billing_phone') AS phone_edited,
           bool_or(meta_key LIKE '%_address_1') AS street_edited,
           bool_or(meta_key LIKE '%_address_2') AS landmark_edited,
           max(value) FILTER (meta_key = 'billing_phone' AND trim(value) <> '') AS phone,
           max(value) FILTER (meta_key = 'billing_address_1' AND trim(value) <> '') AS b1,
           max(value) FILTER (meta_key = 'shipping_address_1' AND trim(value) <> '') AS s1,
           max(value) FILTER (meta_key = 'billing_address_2' AND trim(value) <> '') AS b2,
           max(value) FILTER (meta_key = 'shipping_address_2' AND trim(value) <> '') AS s2
    FROM latest JOIN wc_customer_lookup c USING (user_id)
    GROUP BY c.customer_id
)
SELECT coalesce(m.Member_ID__c, e.id) AS Member_ID__c, m.First_Name__c, m.Last_Name__c, m.Email__c, m.City__c,
       m.Zipcode__c, m.State__c,
       CASE WHEN e.phone_edited THEN e.phone ELSE m.Primary_Phone__c END AS Primary_Phone__c,
       CASE WHEN e.street_edited THEN coalesce(e.b1, e.s1) ELSE m.Street__c END AS Street__c,
       CASE WHEN e.landmark_edited THEN coalesce(e.b2, e.s2) ELSE m.Landmark__c END AS Landmark__c,
       m.Plan__c, m.Membership_Expiration__c, m.Member_Since__c, m.Member_Status__c, m.LastModifiedDate
FROM crm_members m FULL JOIN edits e ON e.id = m.Member_ID__c
