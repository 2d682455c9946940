WITH p AS (
    SELECT DISTINCT course_id, student_id FROM enrollments
    WHERE course_id IN (SELECT course_id FROM courses) AND student_id IN (SELECT student_id FROM students)
)
SELECT p.course_id, p.student_id,
       (SELECT count(*) FROM assignments AS a WHERE a.course_id = p.course_id)::BIGINT AS assignment_count
FROM p
WHERE NOT EXISTS (
    SELECT 1 FROM scores AS s JOIN assignments AS a USING (assignment_id)
    WHERE s.student_id = p.student_id AND a.course_id = p.course_id AND s.score IS NOT NULL
)
