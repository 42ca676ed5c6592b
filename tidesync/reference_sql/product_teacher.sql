-- Least teacher term (directly under term 248) per object.
SELECT r.object_id, min(x.term_id) AS teacher_id, count(DISTINCT x.term_id) AS n_teachers
FROM term_relationships r
JOIN term_taxonomy x ON x.term_taxonomy_id = r.term_taxonomy_id
WHERE x.parent = 248
GROUP BY r.object_id
