-- Root post of each product or variation by parent links; NULL on a cycle.
WITH RECURSIVE links AS (
    SELECT p.ID, p.post_parent FROM posts p
    WHERE p.post_parent <> 0 AND EXISTS (SELECT 1 FROM posts q WHERE q.ID = p.post_parent)
), walk(ID, cur, depth) AS (
    SELECT ID, ID, 0 FROM posts WHERE post_type IN ('product', 'product_variation')
    UNION ALL
    SELECT w.ID, l.post_parent, w.depth + 1
    FROM walk w JOIN links l ON l.ID = w.cur
    WHERE w.depth <= (SELECT count(*) FROM links)
), ends AS (
    SELECT w.ID, w.cur, w.depth FROM walk w WHERE NOT EXISTS (SELECT 1 FROM links l WHERE l.ID = w.cur)
)
SELECT s.ID, e.cur AS root_id, CAST(e.depth AS INTEGER) AS depth
FROM (SELECT ID FROM posts WHERE post_type IN ('product', 'product_variation')) s
LEFT JOIN ends e ON e.ID = s.ID
