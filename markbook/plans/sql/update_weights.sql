WITH latest AS (
    SELECT course_id, category_id, arg_max(new_weight_percentage, change_id) AS w
    FROM weight_changes GROUP BY course_id, category_id
),
prop AS (
    SELECT c.category_id, c.course_id, c.weight_percentage AS old_weight, coalesce(l.w, c.weight_percentage) AS nw
    FROM categories AS c LEFT JOIN latest AS l USING (course_id, category_id)
    WHERE c.course_id IN (SELECT course_id FROM weight_changes)
),
bad AS (
    SELECT w.course_id FROM weight_changes AS w JOIN categories AS c ON c.category_id = w.category_id
    WHERE c.course_id <> w.course_id
    UNION SELECT course_id FROM weight_changes WHERE new_weight_percentage IS NULL OR new_weight_percentage < 0 OR new_weight_percentage > 100
    UNION SELECT course_id FROM prop GROUP BY course_id HAVING sum(nw) > 100
)
SELECT category_id, course_id, old_weight,
       (CASE WHEN course_id IN (SELECT course_id FROM bad) THEN old_weight ELSE nw END)::DECIMAL(5, 2) AS new_weight,
       course_id NOT IN (SELECT course_id FROM bad) AS accepted
FROM prop
