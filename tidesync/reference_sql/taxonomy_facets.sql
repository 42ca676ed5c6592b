-- Category, weekday, trimester and year labels from each product's own relationships.
WITH f AS (
    SELECT object_id,
           max(CASE WHEN term_taxonomy_id IN (23, 192, 256, 27, 111, 42, 64) THEN term_taxonomy_id END) AS cat,
           max(CASE WHEN term_taxonomy_id IN (31, 32, 37, 34, 40, 48, 309) THEN term_taxonomy_id END) AS wd,
           max(CASE WHEN term_taxonomy_id IN (275, 273, 274) THEN term_taxonomy_id END) AS tri,
           max(CASE WHEN term_taxonomy_id BETWEEN 277 AND 284 THEN term_taxonomy_id END) AS yr
    FROM term_relationships GROUP BY object_id
)
SELECT p.ID,
       CASE f.cat WHEN 23 THEN 'Classes' WHEN 192 THEN 'Clubhouse Only' WHEN 256 THEN 'Event'
                  WHEN 27 THEN 'Membership' WHEN 111 THEN 'Open Studios' WHEN 42 THEN 'Transportation'
                  WHEN 64 THEN 'Workshops' END AS Category,
       CASE f.wd WHEN 31 THEN 'Monday' WHEN 32 THEN 'Tuesday' WHEN 37 THEN 'Wednesday' WHEN 34 THEN 'Thursday'
                 WHEN 40 THEN 'Friday' WHEN 48 THEN 'Saturday' WHEN 309 THEN 'Sunday' END AS Day_of_Week,
       CASE f.tri WHEN 275 THEN 'Winter' WHEN 273 THEN 'Spring' WHEN 274 THEN 'Fall' END AS Trimester,
       CAST(f.yr - 277 + 2023 AS VARCHAR) AS Year
FROM posts p
LEFT JOIN f ON f.object_id = p.ID
WHERE p.post_type IN ('product', 'product_variation')
