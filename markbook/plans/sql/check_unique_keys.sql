WITH v AS (
    SELECT 'students' AS table_name, 'uq_student_email' AS rule, x.student_id::VARCHAR AS row_key
    FROM (SELECT student_id, lower(strip_accents(email)) AS k0 FROM students WHERE email IS NOT NULL) AS x
    JOIN (SELECT k0 FROM (SELECT student_id, lower(strip_accents(email)) AS k0 FROM students WHERE email IS NOT NULL) GROUP BY k0 HAVING count(DISTINCT student_id) > 1) AS g
      ON x.k0 = g.k0
    UNION ALL
    SELECT 'courses' AS table_name, 'uq_course_offering' AS rule, x.course_id::VARCHAR AS row_key
    FROM (SELECT course_id, lower(strip_accents(department)) AS k0, lower(strip_accents(course_number)) AS k1, lower(strip_accents(semester)) AS k2, year AS k3 FROM courses WHERE department IS NOT NULL AND course_number IS NOT NULL AND semester IS NOT NULL AND year IS NOT NULL) AS x
    JOIN (SELECT k0, k1, k2, k3 FROM (SELECT course_id, lower(strip_accents(department)) AS k0, lower(strip_accents(course_number)) AS k1, lower(strip_accents(semester)) AS k2, year AS k3 FROM courses WHERE department IS NOT NULL AND course_number IS NOT NULL AND semester IS NOT NULL AND year IS NOT NULL) GROUP BY k0, k1, k2, k3 HAVING count(DISTINCT course_id) > 1) AS g
      ON x.k0 = g.k0 AND x.k1 = g.k1 AND x.k2 = g.k2 AND x.k3 = g.k3
    UNION ALL
    SELECT 'enrollments' AS table_name, 'uq_enrollment' AS rule, x.enrollment_id::VARCHAR AS row_key
    FROM (SELECT enrollment_id, student_id AS k0, course_id AS k1 FROM enrollments WHERE student_id IS NOT NULL AND course_id IS NOT NULL) AS x
    JOIN (SELECT k0, k1 FROM (SELECT enrollment_id, student_id AS k0, course_id AS k1 FROM enrollments WHERE student_id IS NOT NULL AND course_id IS NOT NULL) GROUP BY k0, k1 HAVING count(DISTINCT enrollment_id) > 1) AS g
      ON x.k0 = g.k0 AND x.k1 = g.k1
    UNION ALL
    SELECT 'categories' AS table_name, 'uq_course_category_name' AS rule, x.category_id::VARCHAR AS row_key
    FROM (SELECT category_id, course_id AS k0, lower(strip_accents(category_name)) AS k1 FROM categories WHERE course_id IS NOT NULL AND category_name IS NOT NULL) AS x
    JOIN (SELECT k0, k1 FROM (SELECT category_id, course_id AS k0, lower(strip_accents(category_name)) AS k1 FROM categories WHERE course_id IS NOT NULL AND category_name IS NOT NULL) GROUP BY k0, k1 HAVING count(DISTINCT category_id) > 1) AS g
      ON x.k0 = g.k0 AND x.k1 = g.k1
    UNION ALL
    SELECT 'assignments' AS table_name, 'uq_assignment_name_in_course' AS rule, x.assignment_id::VARCHAR AS row_key
    FROM (SELECT assignment_id, course_id AS k0, lower(strip_accents(assignment_name)) AS k1 FROM assignments WHERE course_id IS NOT NULL AND assignment_name IS NOT NULL) AS x
    JOIN (SELECT k0, k1 FROM (SELECT assignment_id, course_id AS k0, lower(strip_accents(assignment_name)) AS k1 FROM assignments WHERE course_id IS NOT NULL AND assignment_name IS NOT NULL) GROUP BY k0, k1 HAVING count(DISTINCT assignment_id) > 1) AS g
      ON x.k0 = g.k0 AND x.k1 = g.k1
    UNION ALL
    SELECT 'scores' AS table_name, 'uq_student_assignment' AS rule, x.score_id::VARCHAR AS row_key
    FROM (SELECT score_id, student_id AS k0, assignment_id AS k1 FROM scores WHERE student_id IS NOT NULL AND assignment_id IS NOT NULL) AS x
    JOIN (SELECT k0, k1 FROM (SELECT score_id, student_id AS k0, assignment_id AS k1 FROM scores WHERE student_id IS NOT NULL AND assignment_id IS NOT NULL) GROUP BY k0, k1 HAVING count(DISTINCT score_id) > 1) AS g
      ON x.k0 = g.k0 AND x.k1 = g.k1
)
SELECT DISTINCT table_name, rule, row_key, CASE
        WHEN rule = 'no_categories' THEN 'course has no category'
        WHEN rule = 'weights_not_100' THEN 'course weights do not total 100'
        WHEN rule = 'weights_exceed_100' THEN 'course weights would total above 100'
        WHEN rule = 'category_moved' THEN 'category would move to another course'
        WHEN rule = 'score_course_mismatch' THEN 'assignment is not in the score''s course'
        WHEN rule = 'score_above_max' THEN 'score above the assignment''s max_points'
        WHEN rule = 'unknown_assignment' THEN 'assignment does not exist'
        WHEN rule = 'invalid_due_date' THEN 'due date is not a valid yyyy-mm-dd date'
        WHEN starts_with(rule, 'nn_') THEN 'required value is null'
        WHEN starts_with(rule, 'type_') THEN 'text longer than its declared limit'
        WHEN starts_with(rule, 'pk_') THEN 'id occurs in more than one row'
        WHEN starts_with(rule, 'uq_') THEN 'unique key shared with another row'
        WHEN starts_with(rule, 'fk_') THEN 'referenced row does not exist'
        WHEN starts_with(rule, 'chk_') THEN 'value outside its declared range'
        ELSE rule
    END AS detail
FROM v
