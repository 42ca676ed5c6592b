-- Every ancestor of every term by parent links, at the least depth.
WITH RECURSIVE edges AS (
    SELECT DISTINCT term_id, parent FROM term_taxonomy WHERE parent <> 0
), walk(term_id, ancestor_id, depth) AS (
    SELECT term_id, parent, 1 FROM edges
    UNION
    SELECT w.term_id, e.parent, w.depth + 1
    FROM walk w JOIN edges e ON e.term_id = w.ancestor_id
    WHERE w.depth <= (SELECT count(*) FROM edges)
)
SELECT term_id, ancestor_id, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY term_id, ancestor_id
