SELECT DISTINCT assignment_id, student_id, score_id, score FROM scores
