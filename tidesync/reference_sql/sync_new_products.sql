-- Product records, with stock, for products logged as inserted.
WITH p AS (
    SELECT ID, post_title, guid, post_parent, post_type, post_date,
           CASE WHEN post_parent <> 0 THEN post_parent ELSE ID END AS source_id
    FROM posts WHERE post_type IN ('product', 'product_variation')
      AND ID IN (SELECT id FROM trigger_table WHERE NOT is_processed AND table_name = 'posts'
                 AND operation = 'INSERT')
), teacher AS (
    SELECT r.object_id, min(x.term_id) AS teacher_id
    FROM term_relationships r JOIN term_taxonomy x ON x.term_taxonomy_id = r.term_taxonomy_id
    WHERE x.parent = 248 GROUP BY r.object_id
), tags AS (
    SELECT r.object_id, array_to_string(list_sort(list_distinct(list(t.name))), ';') AS tags
    FROM term_relationships r
    JOIN term_taxonomy x ON x.term_taxonomy_id = r.term_taxonomy_id AND x.taxonomy = 'product_tag'
    JOIN terms t ON t.term_id = x.term_id
    GROUP BY r.object_id
), f AS (
    SELECT object_id,
           max(CASE WHEN term_taxonomy_id IN (23, 192, 256, 27, 111, 42, 64) THEN term_taxonomy_id END) AS cat,
           max(CASE WHEN term_taxonomy_id IN (31, 32, 37, 34, 40, 48, 309) THEN term_taxonomy_id END) AS wd,
           max(CASE WHEN term_taxonomy_id IN (275, 273, 274) THEN term_taxonomy_id END) AS tri,
           max(CASE WHEN term_taxonomy_id BETWEEN 277 AND 284 THEN term_taxonomy_id END) AS yr
    FROM term_relationships GROUP BY object_id
)
SELECT p.ID AS Product_Identifier, p.post_title AS Name, p.guid AS Product_Page_URL,
       lk.max_price AS Regular_Price, p.post_parent AS Post_Parent, p.post_type AS Product_Type,
       teacher.teacher_id AS Id, coalesce(tags.tags, '') AS Tags, false AS Did_Not_Run,
       strftime(p.post_date, '%Y-%m-%d') AS Post_Date, strftime(p.post_date, '%H:%M:%S') AS Time,
       'shop-sync - ' || strftime(current_date, '%Y-%m-%d') AS Source,
       CASE f.cat WHEN 23 THEN 'Classes' WHEN 192 THEN 'Clubhouse Only' WHEN 256 THEN 'Event'
                  WHEN 27 THEN 'Membership' WHEN 111 THEN 'Open Studios' WHEN 42 THEN 'Transportation'
                  WHEN 64 THEN 'Workshops' END AS Category,
       CASE f.wd WHEN 31 THEN 'Monday' WHEN 32 THEN 'Tuesday' WHEN 37 THEN 'Wednesday' WHEN 34 THEN 'Thursday'
                 WHEN 40 THEN 'Friday' WHEN 48 THEN 'Saturday' WHEN 309 THEN 'Sunday' END AS Day_of_Week,
       CASE f.tri WHEN 275 THEN 'Winter' WHEN 273 THEN 'Spring' WHEN 274 THEN 'Fall' END AS Trimester,
       CAST(f.yr - 277 + 2023 AS VARCHAR) AS Year,
       lk.stock_quantity AS Available_Stock
FROM p
LEFT JOIN teacher ON teacher.object_id = p.source_id
LEFT JOIN tags ON tags.object_id = p.source_id
LEFT JOIN f ON f.object_id = p.ID
LEFT JOIN wc_product_meta_lookup lk ON lk.product_id = p.ID
