WITH ch AS (SELECT *, lower(strip_accents(category_name)) AS nk FROM weight_changes),
sc AS (
    SELECT c.*, lower(strip_accents(c.category_name)) AS nk FROM categories AS c
    WHERE c.course_id IN (SELECT course_id FROM weight_changes)
),
m AS (
    SELECT sc.category_id, count(*) AS nmatch, max(ch.new_weight_percentage) AS w
    FROM sc JOIN ch USING (course_id, nk) GROUP BY sc.category_id
),
prop AS (
    SELECT sc.category_id, sc.course_id, sc.weight_percentage AS old_weight,
           CASE WHEN m.nmatch IS NOT NULL THEN m.w ELSE sc.weight_percentage END AS nw, m.nmatch
    FROM sc LEFT JOIN m USING (category_id)
),
bad AS (
    SELECT course_id FROM weight_changes WHERE new_weight_percentage IS NULL OR new_weight_percentage < 0 OR new_weight_percentage > 100
    UNION SELECT course_id FROM prop WHERE nmatch > 1
    UNION SELECT course_id FROM prop GROUP BY course_id HAVING sum(nw) > 100
)
SELECT category_id, course_id, old_weight,
       (CASE WHEN course_id IN (SELECT course_id FROM bad) THEN old_weight ELSE nw END)::DECIMAL(5, 2) AS new_weight,
       course_id NOT IN (SELECT course_id FROM bad) AS accepted
FROM prop
