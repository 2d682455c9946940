WITH term AS (SELECT DISTINCT course_id FROM courses WHERE lower(trim(semester, ' ')) = 'fall' AND year = 2025),
scored AS (
    SELECT a.course_id, s.student_id, count(DISTINCT s.score_id) AS n FROM scores AS s JOIN assignments AS a USING (assignment_id)
    WHERE a.course_id IN (FROM term) GROUP BY ALL
),
pairs AS (
    SELECT course_id, student_id FROM enrollments WHERE course_id IN (FROM term) UNION SELECT course_id, student_id FROM scored
)
SELECT course_id, student_id, final_grade, final_grade_with_drop, coalesce(n, 0) AS scores_archived
FROM pairs LEFT JOIN scored USING (course_id, student_id) LEFT JOIN {grade_comparison} USING (course_id, student_id)
