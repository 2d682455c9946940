WITH t AS (
    SELECT course_id, count(*) AS n, sum(weight_percentage) AS total FROM categories GROUP BY course_id
),
r AS (
    SELECT c.course_id, coalesce(t.n, 0)::BIGINT AS category_count,
           coalesce(t.total, 0)::DECIMAL(9, 2) AS total_weight
    FROM (SELECT DISTINCT course_id FROM courses) AS c LEFT JOIN t USING (course_id)
)
SELECT course_id, category_count, total_weight,
       CASE WHEN category_count = 0 THEN 'no_categories'
            WHEN total_weight <> 100 THEN 'weights_not_100' ELSE 'ok' END AS status
FROM r
