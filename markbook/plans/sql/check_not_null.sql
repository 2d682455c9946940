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
