WITH RECURSIVE req AS (
    SELECT request_id, course_id, category_id, assignment_name,
           coalesce(max_points, 100.00)::DECIMAL(7, 2) AS max_points,
           CASE WHEN regexp_full_match(trim(due_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(due_date), '%Y-%m-%d')::DATE END AS dd, due_date AS due_text, lower(strip_accents(assignment_name)) AS nk
    FROM new_assignments
),
gate AS (SELECT course_id FROM categories GROUP BY course_id HAVING sum(weight_percentage) = 100),
ok AS (
    SELECT req.* FROM req
    WHERE req.course_id IN (SELECT course_id FROM gate)
      AND EXISTS (SELECT 1 FROM categories AS c WHERE c.course_id = req.course_id AND c.category_id = req.category_id)
      AND length(req.assignment_name) <= 100
      AND NOT EXISTS (SELECT 1 FROM assignments AS a WHERE a.course_id = req.course_id AND lower(strip_accents(a.assignment_name)) = req.nk)
      AND req.max_points > 0
      AND (req.due_text IS NULL OR req.dd IS NOT NULL)
),
firsts AS (SELECT * FROM ok WHERE request_id IN (SELECT min(request_id) FROM ok GROUP BY course_id, nk)),
added AS (
    SELECT (SELECT coalesce(max(assignment_id), 0) FROM assignments)
           + row_number() OVER (ORDER BY course_id, request_id) AS assignment_id,
           request_id, course_id, category_id, assignment_name, max_points, dd AS due_date
    FROM firsts
),
grown AS (
    SELECT assignment_id, course_id, category_id, assignment_name, max_points, due_date FROM assignments
    UNION ALL
    SELECT assignment_id, course_id, category_id, assignment_name, max_points, due_date FROM added
),
adj AS (
    SELECT p.*, row_number() OVER (ORDER BY p.adjustment_id) AS k
    FROM point_adjustments AS p WHERE p.assignment_id IN (SELECT assignment_id FROM grown)
),
base AS (
    SELECT b.score_id, b.assignment_id, b.student_id, b.score, m.max_points, st.last_name
    FROM (SELECT DISTINCT score_id, assignment_id, student_id, score FROM scores WHERE score IS NOT NULL) AS b
    JOIN (SELECT DISTINCT assignment_id, max_points FROM grown) AS m USING (assignment_id)
    LEFT JOIN students AS st USING (student_id)
),
steps(k, score_id, v, hit, changed) AS (
    SELECT 0::BIGINT, score_id, score, false, false FROM base
    UNION ALL
    SELECT x.k, x.score_id,
           CASE WHEN x.hit THEN least(x.v + x.points, x.max_points) ELSE x.v END,
           x.hit,
           x.hit AND least(x.v + x.points, x.max_points) <> x.v
    FROM (
        SELECT a.k, st.score_id, st.v, a.points, b.max_points,
               a.assignment_id = b.assignment_id
               AND (a.last_name_contains IS NULL
                    OR coalesce(contains(lower(strip_accents(b.last_name)), lower(strip_accents(a.last_name_contains))), false)) AS hit
        FROM steps AS st JOIN adj AS a ON a.k = st.k + 1 JOIN base AS b USING (score_id)
    ) AS x
),
final_v AS (SELECT score_id, v FROM steps WHERE k = (SELECT coalesce(max(k), 0) FROM adj)),
adjusted AS (
    SELECT b.score_id, b.assignment_id, b.student_id, b.course_id,
           coalesce(f.v::DECIMAL(7, 2), b.score) AS score
    FROM (SELECT DISTINCT * FROM scores) AS b LEFT JOIN final_v AS f USING (score_id)
),
prop AS (
    SELECT c.category_id, c.course_id, c.category_name, c.weight_percentage AS old_weight,
           coalesce((SELECT max(x.new_weight_percentage) FROM weight_changes AS x
                     WHERE x.course_id = c.course_id AND x.category_id = c.category_id), 0) AS nw
    FROM categories AS c WHERE c.course_id IN (SELECT course_id FROM weight_changes)
),
bad AS (
    SELECT course_id FROM weight_changes GROUP BY course_id, category_id HAVING count(*) > 1
    UNION SELECT course_id FROM weight_changes WHERE new_weight_percentage IS NULL OR new_weight_percentage < 0 OR new_weight_percentage > 100
    UNION SELECT course_id FROM prop GROUP BY course_id HAVING sum(nw) <> 100
),
reweighted AS (
    SELECT category_id, course_id, category_name,
           (CASE WHEN course_id IN (SELECT course_id FROM bad) THEN old_weight ELSE nw END)::DECIMAL(5, 2) AS weight_percentage
    FROM prop
    UNION ALL
    SELECT category_id, course_id, category_name, weight_percentage FROM categories
    WHERE course_id NOT IN (SELECT course_id FROM weight_changes)
),
s AS (
    SELECT DISTINCT score_id, assignment_id, student_id, score FROM adjusted
),
r AS (
    SELECT a.course_id, s.student_id, a.category_id, a.assignment_id, s.score_id, s.score, a.max_points,
           CASE WHEN a.max_points <> 0
                THEN (s.score * 100)::BIGINT::DOUBLE * 100 / (a.max_points * 100)::BIGINT::DOUBLE END AS pct,
           CASE WHEN a.max_points <> 0
                THEN (s.score * 100)::BIGINT::DOUBLE / (a.max_points * 100)::BIGINT::DOUBLE END AS ratio
    FROM s JOIN grown AS a USING (assignment_id)
),
k AS (
    SELECT *,
           row_number() OVER (PARTITION BY course_id, student_id, category_id
                              ORDER BY ratio ASC NULLS FIRST, assignment_id, score_id) AS rk,
           count(*) OVER (PARTITION BY course_id, student_id, category_id) AS n
    FROM r
),
c AS (
    SELECT course_id, student_id, category_id,
           avg(pct) AS avg_pct,
           CASE WHEN max(n) = 1 THEN avg(pct) ELSE avg(CASE WHEN rk > 1 THEN pct END) END AS drop_pct,
           count(pct) AS n_scored
    FROM k GROUP BY course_id, student_id, category_id
),
g AS (
    SELECT course_id FROM reweighted GROUP BY course_id HAVING sum(weight_percentage) = 100
),
t AS (
    SELECT c.course_id, c.student_id,
           sum(c.avg_pct * w.weight_percentage::DOUBLE / 100) AS raw,
           sum(c.drop_pct * w.weight_percentage::DOUBLE / 100) AS raw_drop
    FROM c LEFT JOIN reweighted AS w USING (category_id)
    WHERE c.course_id IN (SELECT course_id FROM g)
    GROUP BY c.course_id, c.student_id
),
fg AS (
    SELECT t.course_id, t.student_id, st.first_name, st.last_name,
           round(raw::DECIMAL(28, 10), 2)::DECIMAL(10, 2) AS final_grade,
           round(raw_drop::DECIMAL(28, 10), 2)::DECIMAL(10, 2) AS final_grade_with_drop
    FROM t JOIN students AS st USING (student_id)
)
SELECT course_id, student_id, first_name, last_name, final_grade, final_grade_with_drop FROM fg
