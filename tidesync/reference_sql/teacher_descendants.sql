-- Terms at any depth below term 248.
WITH RECURSIVE edges AS (
    SELECT DISTINCT term_id, parent FROM term_taxonomy WHERE parent <> 0
), walk(term_id, ancestor_id, depth) AS (
    SELECT term_id, parent, 1 FROM edges
    UNION
    SELECT w.term_id, e.parent, w.depth + 1
    FROM walk w JOIN edges e ON e.term_id = w.ancestor_id
    WHERE w.depth <= (SELECT count(*) FROM edges)
), below AS (
    SELECT term_id, min(depth) AS depth FROM walk WHERE ancestor_id = 248 GROUP BY term_id
)
SELECT b.term_id, (SELECT min(t.name) FROM terms t WHERE t.term_id = b.term_id) AS name,
       CAST(b.depth AS INTEGER) AS depth, b.depth = 1 AS direct
FROM below b
