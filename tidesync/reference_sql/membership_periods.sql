-- Memberships of each member joined into periods that neither overlap nor touch.
WITH dated AS (
    SELECT p.ID, p.post_author, p.post_parent,
           (SELECT try_cast(left(m.meta_value, 10) AS DATE) FROM postmeta m
            WHERE m.post_id = p.ID AND m.meta_key = '_start_date' ORDER BY m.meta_id DESC LIMIT 1) AS first_day,
           (SELECT try_cast(left(m.meta_value, 10) AS DATE) FROM postmeta m
            WHERE m.post_id = p.ID AND m.meta_key = '_end_date' ORDER BY m.meta_id DESC LIMIT 1) AS last_day
    FROM posts p WHERE p.post_type = 'wc_user_membership'
), spans AS (
    SELECT ID, post_author, post_parent, first_day,
           greatest(first_day, coalesce(last_day, DATE '9999-12-31')) AS last_day
    FROM dated WHERE first_day IS NOT NULL
), marked AS (
    SELECT *, max(last_day) OVER (PARTITION BY post_author ORDER BY first_day, ID
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM spans
), numbered AS (
    SELECT *, sum(CASE WHEN reached IS NULL OR first_day - reached > 1 THEN 1 ELSE 0 END)
              OVER (PARTITION BY post_author ORDER BY first_day, ID) AS period
    FROM marked
), periods AS (
    SELECT post_author, min(first_day) AS period_start, max(last_day) AS period_end, count(*) AS n_memberships,
           count(DISTINCT post_parent) AS n_plans
    FROM numbered GROUP BY post_author, period
)
SELECT c.customer_id AS Member_ID, p.period_start, nullif(p.period_end, DATE '9999-12-31') AS period_end,
       p.n_memberships, p.n_plans
FROM periods p JOIN wc_customer_lookup c ON c.user_id = p.post_author
