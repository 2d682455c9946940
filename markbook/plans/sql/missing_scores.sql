WITH p AS (
    SELECT DISTINCT course_id, student_id FROM enrollments
    WHERE course_id IN (SELECT course_id FROM courses) AND student_id IN (SELECT student_id FROM students)
)
SELECT p.course_id, p.student_id, a.assignment_id, a.due_date
FROM p JOIN assignments AS a ON a.course_id = p.course_id
WHERE NOT EXISTS (
    SELECT 1 FROM scores AS s
    WHERE s.assignment_id = a.assignment_id AND s.student_id = p.student_id AND s.score IS NOT NULL
)
