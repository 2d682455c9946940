SELECT DISTINCT score_id, assignment_id, student_id, course_id, score FROM scores
