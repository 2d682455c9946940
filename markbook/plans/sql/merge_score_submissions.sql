WITH sub AS (SELECT DISTINCT * FROM score_submissions),
valid AS (
    SELECT sub.* FROM sub
    JOIN (SELECT DISTINCT assignment_id, course_id, max_points FROM assignments) AS a USING (assignment_id, course_id)
    WHERE EXISTS (SELECT 1 FROM enrollments AS e WHERE e.student_id = sub.student_id AND e.course_id = sub.course_id)
      AND sub.score IS NOT NULL AND sub.score >= 0 AND sub.score <= a.max_points
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY student_id, assignment_id
                                 ORDER BY submitted_at DESC, submission_id DESC) AS rn
    FROM valid
),
win AS (SELECT student_id, assignment_id, course_id, score, submission_id FROM ranked WHERE rn = 1),
stored AS (SELECT student_id, assignment_id, min(score_id) AS score_id FROM scores GROUP BY student_id, assignment_id),
merged AS (
    SELECT b.score_id, b.assignment_id, b.student_id, b.course_id, b.score
    FROM (SELECT DISTINCT * FROM scores) AS b
    WHERE NOT EXISTS (SELECT 1 FROM win AS w WHERE w.student_id = b.student_id AND w.assignment_id = b.assignment_id)
    UNION ALL
    SELECT coalesce(st.score_id, -w.submission_id) AS score_id, w.assignment_id, w.student_id, w.course_id, w.score
    FROM win AS w LEFT JOIN stored AS st USING (student_id, assignment_id)
)
SELECT w.student_id, w.assignment_id, w.course_id, w.score, w.submission_id, st.score_id
FROM win AS w LEFT JOIN stored AS st USING (student_id, assignment_id)
