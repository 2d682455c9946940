WITH prop AS (
    SELECT c.category_id, c.course_id, c.category_name, c.weight_percentage AS old_weight,
           coalesce((SELECT max(x.new_weight_percentage) FROM weight_changes AS x
                     WHERE x.course_id = c.course_id AND x.category_id = c.category_id), 0) AS nw
    FROM categories AS c WHERE c.course_id IN (SELECT course_id FROM weight_changes)
),
bad AS (
    SELECT course_id FROM weight_changes GROUP BY course_id, category_id HAVING count(*) > 1
    UNION SELECT course_id FROM weight_changes WHERE new_weight_percentage IS NULL OR new_weight_percentage < 0 OR new_weight_percentage > 100
    UNION SELECT course_id FROM prop GROUP BY course_id HAVING sum(nw) <> 100
)
SELECT category_id, course_id, old_weight,
       (CASE WHEN course_id IN (SELECT course_id FROM bad) THEN old_weight ELSE nw END)::DECIMAL(5, 2) AS new_weight,
       course_id NOT IN (SELECT course_id FROM bad) AS accepted
FROM prop
