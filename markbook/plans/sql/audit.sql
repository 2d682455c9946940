WITH v AS (
    SELECT 'students' AS table_name, 'nn_students_student_id' AS rule, student_id::VARCHAR AS row_key FROM students WHERE student_id IS NULL
    UNION ALL
    SELECT 'students' AS table_name, 'nn_students_first_name' AS rule, student_id::VARCHAR AS row_key FROM students WHERE first_name IS NULL
    UNION ALL
    SELECT 'students' AS table_name, 'nn_students_last_name' AS rule, student_id::VARCHAR AS row_key FROM students WHERE last_name IS NULL
    UNION ALL
    SELECT 'students' AS table_name, 'nn_students_email' AS rule, student_id::VARCHAR AS row_key FROM students WHERE email IS NULL
    UNION ALL
    SELECT 'courses' AS table_name, 'nn_courses_course_id' AS rule, course_id::VARCHAR AS row_key FROM courses WHERE course_id IS NULL
    UNION ALL
    SELECT 'courses' AS table_name, 'nn_courses_department' AS rule, course_id::VARCHAR AS row_key FROM courses WHERE department IS NULL
    UNION ALL
    SELECT 'courses' AS table_name, 'nn_courses_course_number' AS rule, course_id::VARCHAR AS row_key FROM courses WHERE course_number IS NULL
    UNION ALL
    SELECT 'courses' AS table_name, 'nn_courses_course_name' AS rule, course_id::VARCHAR AS row_key FROM courses WHERE course_name IS NULL
    UNION ALL
    SELECT 'courses' AS table_name, 'nn_courses_semester' AS rule, course_id::VARCHAR AS row_key FROM courses WHERE semester IS NULL
    UNION ALL
    SELECT 'courses' AS table_name, 'nn_courses_year' AS rule, course_id::VARCHAR AS row_key FROM courses WHERE year IS NULL
    UNION ALL
    SELECT 'enrollments' AS table_name, 'nn_enrollments_enrollment_id' AS rule, enrollment_id::VARCHAR AS row_key FROM enrollments WHERE enrollment_id IS NULL
    UNION ALL
    SELECT 'enrollments' AS table_name, 'nn_enrollments_student_id' AS rule, enrollment_id::VARCHAR AS row_key FROM enrollments WHERE student_id IS NULL
    UNION ALL
    SELECT 'enrollments' AS table_name, 'nn_enrollments_course_id' AS rule, enrollment_id::VARCHAR AS row_key FROM enrollments WHERE course_id IS NULL
    UNION ALL
    SELECT 'categories' AS table_name, 'nn_categories_category_id' AS rule, category_id::VARCHAR AS row_key FROM categories WHERE category_id IS NULL
    UNION ALL
    SELECT 'categories' AS table_name, 'nn_categories_course_id' AS rule, category_id::VARCHAR AS row_key FROM categories WHERE course_id IS NULL
    UNION ALL
    SELECT 'categories' AS table_name, 'nn_categories_category_name' AS rule, category_id::VARCHAR AS row_key FROM categories WHERE category_name IS NULL
    UNION ALL
    SELECT 'categories' AS table_name, 'nn_categories_weight_percentage' AS rule, category_id::VARCHAR AS row_key FROM categories WHERE weight_percentage IS NULL
    UNION ALL
    SELECT 'assignments' AS table_name, 'nn_assignments_assignment_id' AS rule, assignment_id::VARCHAR AS row_key FROM assignments WHERE assignment_id IS NULL
    UNION ALL
    SELECT 'assignments' AS table_name, 'nn_assignments_course_id' AS rule, assignment_id::VARCHAR AS row_key FROM assignments WHERE course_id IS NULL
    UNION ALL
    SELECT 'assignments' AS table_name, 'nn_assignments_category_id' AS rule, assignment_id::VARCHAR AS row_key FROM assignments WHERE category_id IS NULL
    UNION ALL
    SELECT 'assignments' AS table_name, 'nn_assignments_assignment_name' AS rule, assignment_id::VARCHAR AS row_key FROM assignments WHERE assignment_name IS NULL
    UNION ALL
    SELECT 'assignments' AS table_name, 'nn_assignments_max_points' AS rule, assignment_id::VARCHAR AS row_key FROM assignments WHERE max_points IS NULL
    UNION ALL
    SELECT 'scores' AS table_name, 'nn_scores_score_id' AS rule, score_id::VARCHAR AS row_key FROM scores WHERE score_id IS NULL
    UNION ALL
    SELECT 'scores' AS table_name, 'nn_scores_assignment_id' AS rule, score_id::VARCHAR AS row_key FROM scores WHERE assignment_id IS NULL
    UNION ALL
    SELECT 'scores' AS table_name, 'nn_scores_student_id' AS rule, score_id::VARCHAR AS row_key FROM scores WHERE student_id IS NULL
    UNION ALL
    SELECT 'scores' AS table_name, 'nn_scores_course_id' AS rule, score_id::VARCHAR AS row_key FROM scores WHERE course_id IS NULL
    UNION ALL
    SELECT 'scores' AS table_name, 'nn_scores_score' AS rule, score_id::VARCHAR AS row_key FROM scores WHERE score IS NULL
    UNION ALL
    SELECT 'students' AS table_name, 'pk_students' AS rule, student_id::VARCHAR AS row_key FROM students GROUP BY student_id HAVING count(*) > 1
    UNION ALL
    SELECT 'courses' AS table_name, 'pk_courses' AS rule, course_id::VARCHAR AS row_key FROM courses GROUP BY course_id HAVING count(*) > 1
    UNION ALL
    SELECT 'enrollments' AS table_name, 'pk_enrollments' AS rule, enrollment_id::VARCHAR AS row_key FROM enrollments GROUP BY enrollment_id HAVING count(*) > 1
    UNION ALL
    SELECT 'categories' AS table_name, 'pk_categories' AS rule, category_id::VARCHAR AS row_key FROM categories GROUP BY category_id HAVING count(*) > 1
    UNION ALL
    SELECT 'assignments' AS table_name, 'pk_assignments' AS rule, assignment_id::VARCHAR AS row_key FROM assignments GROUP BY assignment_id HAVING count(*) > 1
    UNION ALL
    SELECT 'scores' AS table_name, 'pk_scores' AS rule, score_id::VARCHAR AS row_key FROM scores GROUP BY score_id HAVING count(*) > 1
    UNION ALL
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
    UNION ALL
    SELECT 'enrollments' AS table_name, 'fk_enrollment_student' AS rule, enrollment_id::VARCHAR AS row_key FROM enrollments WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM students WHERE student_id IS NOT NULL)
    UNION ALL
    SELECT 'enrollments' AS table_name, 'fk_enrollment_course' AS rule, enrollment_id::VARCHAR AS row_key FROM enrollments WHERE course_id IS NOT NULL AND course_id NOT IN (SELECT course_id FROM courses WHERE course_id IS NOT NULL)
    UNION ALL
    SELECT 'categories' AS table_name, 'fk_category_course' AS rule, category_id::VARCHAR AS row_key FROM categories WHERE course_id IS NOT NULL AND course_id NOT IN (SELECT course_id FROM courses WHERE course_id IS NOT NULL)
    UNION ALL
    SELECT 'assignments' AS table_name, 'fk_assignment_course' AS rule, assignment_id::VARCHAR AS row_key FROM assignments WHERE course_id IS NOT NULL AND course_id NOT IN (SELECT course_id FROM courses WHERE course_id IS NOT NULL)
    UNION ALL
    SELECT 'assignments' AS table_name, 'fk_assignment_course_category' AS rule, a.assignment_id::VARCHAR AS row_key FROM assignments AS a WHERE NOT EXISTS (SELECT 1 FROM categories AS c WHERE c.course_id = a.course_id AND c.category_id = a.category_id)
    UNION ALL
    SELECT 'scores' AS table_name, 'fk_score_enrollment' AS rule, s.score_id::VARCHAR AS row_key FROM scores AS s WHERE NOT EXISTS (SELECT 1 FROM enrollments AS e WHERE e.student_id = s.student_id AND e.course_id = s.course_id)
    UNION ALL
    SELECT 'scores' AS table_name, 'fk_score_assignment_course' AS rule, s.score_id::VARCHAR AS row_key FROM scores AS s WHERE NOT EXISTS (SELECT 1 FROM assignments AS a WHERE a.assignment_id = s.assignment_id AND a.course_id = s.course_id)
    UNION ALL
    SELECT 'categories' AS table_name, 'chk_category_weight' AS rule, category_id::VARCHAR AS row_key FROM categories WHERE weight_percentage < 0 OR weight_percentage > 100
    UNION ALL
    SELECT 'assignments' AS table_name, 'chk_assignment_max_points' AS rule, assignment_id::VARCHAR AS row_key FROM assignments WHERE max_points <= 0
    UNION ALL
    SELECT 'scores' AS table_name, 'chk_score_nonnegative' AS rule, score_id::VARCHAR AS row_key FROM scores WHERE score < 0
    UNION ALL
    SELECT 'scores' AS table_name, 'score_course_mismatch' AS rule, s.score_id::VARCHAR AS row_key FROM scores AS s WHERE NOT EXISTS (SELECT 1 FROM assignments AS a WHERE a.assignment_id = s.assignment_id AND a.course_id = s.course_id)
    UNION ALL
    SELECT 'scores' AS table_name, 'score_above_max' AS rule, s.score_id::VARCHAR AS row_key
    FROM scores AS s JOIN assignments AS a ON a.assignment_id = s.assignment_id AND a.course_id = s.course_id
    WHERE s.score > a.max_points
    UNION ALL
    SELECT 'categories' AS table_name, 'weights_exceed_100' AS rule, course_id::VARCHAR AS row_key
    FROM categories GROUP BY course_id HAVING sum(weight_percentage) > 100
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
