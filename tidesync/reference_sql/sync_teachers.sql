-- Teacher records for pending taxonomy changes of direct children of term 248.
SELECT x.term_id AS Id, (SELECT min(t.name) FROM terms t WHERE t.term_id = x.term_id) AS Name,
       false AS Also_a_Member
FROM (SELECT DISTINCT term_id FROM term_taxonomy WHERE parent = 248) x
WHERE x.term_id IN (SELECT id FROM trigger_table WHERE NOT is_processed AND table_name = 'term_taxonomy')
