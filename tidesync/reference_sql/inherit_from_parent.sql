-- Teacher and tags of the parent product for variations, of the post itself otherwise.
WITH p AS (
    SELECT ID, CASE WHEN post_parent <> 0 THEN post_parent ELSE ID END AS source_id
    FROM posts WHERE post_type IN ('product', 'product_variation')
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
)
SELECT p.ID, p.source_id, teacher.teacher_id, coalesce(tags.tags, '') AS Tags
FROM p
LEFT JOIN teacher ON teacher.object_id = p.source_id
LEFT JOIN tags ON tags.object_id = p.source_id
