WITH s AS (SELECT DISTINCT assignment_id, student_id, score_id, score FROM scores)
SELECT s.assignment_id, s.student_id, s.score_id, st.last_name, s.score
FROM s JOIN students AS st USING (student_id)
