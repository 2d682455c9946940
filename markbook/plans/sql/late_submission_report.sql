WITH s AS (SELECT DISTINCT submission_id, assignment_id, submitted_at FROM score_submissions)
SELECT a.assignment_id, a.course_id, a.due_date,
       count(*)::BIGINT AS submissions,
       count(CASE WHEN epoch_us(s.submitted_at) >= (date_diff('day', DATE '1970-01-01', a.due_date) + 1) * 86400000000
                  THEN 1 END)::BIGINT AS late_submissions,
       max(s.submitted_at) AS last_submitted_at
FROM s JOIN assignments AS a USING (assignment_id)
WHERE a.due_date IS NOT NULL
GROUP BY a.assignment_id, a.course_id, a.due_date
