WITH s AS (
    SELECT DISTINCT score_id, assignment_id, student_id, score FROM scores
),
r AS (
    SELECT a.course_id, s.student_id, a.category_id, a.assignment_id, s.score_id, s.score, a.max_points,
           CASE WHEN a.max_points <> 0
                THEN (s.score * 100)::BIGINT::DOUBLE * 100 / (a.max_points * 100)::BIGINT::DOUBLE END AS pct,
           CASE WHEN a.max_points <> 0
                THEN (s.score * 100)::BIGINT::DOUBLE / (a.max_points * 100)::BIGINT::DOUBLE END AS ratio
    FROM s JOIN assignments AS a USING (assignment_id)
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
    SELECT course_id FROM categories GROUP BY course_id HAVING sum(weight_percentage) = 100
),
t AS (
    SELECT c.course_id, c.student_id,
           sum(c.avg_pct * w.weight_percentage::DOUBLE / 100) AS raw,
           sum(c.drop_pct * w.weight_percentage::DOUBLE / 100) AS raw_drop
    FROM c LEFT JOIN categories AS w USING (category_id)
    WHERE c.course_id IN (SELECT course_id FROM g)
    GROUP BY c.course_id, c.student_id
),
fg AS (
    SELECT t.course_id, t.student_id, st.first_name, st.last_name,
           round(raw::DECIMAL(28, 10), 2)::DECIMAL(10, 2) AS final_grade,
           round(raw_drop::DECIMAL(28, 10), 2)::DECIMAL(10, 2) AS final_grade_with_drop
    FROM t JOIN students AS st USING (student_id)
)
SELECT course_id, student_id, category_id, avg_pct AS category_average FROM c
