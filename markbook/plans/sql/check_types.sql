WITH v AS (
    SELECT 'students' AS table_name, 'type_students_first_name' AS rule, student_id::VARCHAR AS row_key FROM students WHERE length(first_name) > 50
    UNION ALL
    SELECT 'students' AS table_name, 'type_students_last_name' AS rule, student_id::VARCHAR AS row_key FROM students WHERE length(last_name) > 50
    UNION ALL
    SELECT 'students' AS table_name, 'type_students_email' AS rule, student_id::VARCHAR AS row_key FROM students WHERE length(email) > 100
    UNION ALL
    SELECT 'courses' AS table_name, 'type_courses_department' AS rule, course_id::VARCHAR AS row_key FROM courses WHERE length(department) > 10
    UNION ALL
    SELECT 'courses' AS table_name, 'type_courses_course_number' AS rule, course_id::VARCHAR AS row_key FROM courses WHERE length(course_number) > 10
    UNION ALL
    SELECT 'courses' AS table_name, 'type_courses_course_name' AS rule, course_id::VARCHAR AS row_key FROM courses WHERE length(course_name) > 100
    UNION ALL
    SELECT 'courses' AS table_name, 'type_courses_semester' AS rule, course_id::VARCHAR AS row_key FROM courses WHERE length(semester) > 20
    UNION ALL
    SELECT 'categories' AS table_name, 'type_categories_category_name' AS rule, category_id::VARCHAR AS row_key FROM categories WHERE length(category_name) > 50
    UNION ALL
    SELECT 'assignments' AS table_name, 'type_assignments_assignment_name' AS rule, assignment_id::VARCHAR AS row_key FROM assignments WHERE length(assignment_name) > 100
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
