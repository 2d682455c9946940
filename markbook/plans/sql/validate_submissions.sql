WITH s AS (SELECT DISTINCT * FROM score_submissions),
j AS (
    SELECT s.submission_id, s.score, s.recorded_at,
           EXISTS (SELECT 1 FROM assignments AS a WHERE a.assignment_id = s.assignment_id) AS known,
           EXISTS (SELECT 1 FROM assignments AS a WHERE a.assignment_id = s.assignment_id AND a.course_id = s.course_id) AS target,
           (SELECT max(a.max_points) FROM assignments AS a
            WHERE a.assignment_id = s.assignment_id AND a.course_id = s.course_id) AS mp,
           EXISTS (SELECT 1 FROM enrollments AS e WHERE e.student_id = s.student_id AND e.course_id = s.course_id) AS enrolled
    FROM s
)
SELECT submission_id, 'unknown_assignment' AS rule, recorded_at FROM j WHERE NOT known
UNION ALL SELECT submission_id, 'score_course_mismatch', recorded_at FROM j WHERE known AND NOT target
UNION ALL SELECT submission_id, 'fk_score_enrollment', recorded_at FROM j WHERE NOT enrolled
UNION ALL SELECT submission_id, 'nn_score', recorded_at FROM j WHERE score IS NULL
UNION ALL SELECT submission_id, 'chk_score_nonnegative', recorded_at FROM j WHERE score < 0
UNION ALL SELECT submission_id, 'score_above_max', recorded_at FROM j WHERE target AND score > mp
