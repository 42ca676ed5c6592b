-- Distinct tag names per object, code-point sorted, joined with ';'.
SELECT r.object_id, array_to_string(list_sort(list_distinct(list(t.name))), ';') AS tags
FROM term_relationships r
JOIN term_taxonomy x ON x.term_taxonomy_id = r.term_taxonomy_id AND x.taxonomy = 'product_tag'
JOIN terms t ON t.term_id = x.term_id
GROUP BY r.object_id
