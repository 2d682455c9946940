WITH p AS (
    SELECT DISTINCT course_id, student_id FROM enrollments
    WHERE course_id IN (SELECT course_id FROM courses) AND student_id IN (SELECT student_id FROM students)
)
SELECT c.course_id, c.course_name, st.student_id, st.first_name, st.last_name, st.email
FROM p JOIN courses AS c USING (course_id) JOIN students AS st USING (student_id)
