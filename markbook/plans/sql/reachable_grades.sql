WITH missing AS {missing_scores},
stored AS (SELECT score_id, assignment_id, student_id, score FROM scores),
lowest AS (
    WITH scores AS (
        SELECT * FROM stored UNION ALL SELECT -row_number() OVER (), assignment_id, student_id, 0 FROM missing
    )
    SELECT * FROM {final_grades}
),
highest AS (
    WITH scores AS (
        SELECT * FROM stored
        UNION ALL SELECT -row_number() OVER (), assignment_id, student_id, max_points FROM missing JOIN assignments USING (assignment_id)
    )
    SELECT * FROM {final_grades}
),
open AS (SELECT course_id, student_id, count(*) AS n FROM missing GROUP BY ALL)
SELECT l.course_id, l.student_id, coalesce(n, 0) AS open_assignments, g.final_grade, l.final_grade AS lowest_grade, h.final_grade AS highest_grade
FROM lowest AS l JOIN highest AS h USING (course_id, student_id)
LEFT JOIN {final_grades} AS g USING (course_id, student_id) LEFT JOIN open USING (course_id, student_id)
SEMI JOIN enrollments USING (course_id, student_id)
