WITH hits AS (
    SELECT DISTINCT s.score_id, s.assignment_id, s.student_id, s.course_id, s.score AS old_score,
           f.submission_id, f.submitted_at, f.score AS new_score
    FROM scores AS s
    JOIN (SELECT DISTINCT * FROM score_submissions) AS f USING (student_id, assignment_id, course_id)
    JOIN assignments AS a ON a.assignment_id = s.assignment_id AND a.course_id = s.course_id
    WHERE f.score >= 0 AND f.score <= a.max_points
)
SELECT score_id, assignment_id, student_id, course_id, old_score, new_score, submission_id
FROM hits
QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY submitted_at DESC, submission_id DESC) = 1
