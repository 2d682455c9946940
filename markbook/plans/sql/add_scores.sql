WITH sub AS (SELECT DISTINCT * FROM score_submissions),
valid AS (
    SELECT sub.* FROM sub
    JOIN (SELECT DISTINCT assignment_id, course_id, max_points FROM assignments) AS a USING (assignment_id, course_id)
    WHERE EXISTS (SELECT 1 FROM enrollments AS e WHERE e.student_id = sub.student_id AND e.course_id = sub.course_id)
      AND sub.score IS NOT NULL AND sub.score >= 0 AND sub.score <= a.max_points
),
ok AS (
    SELECT * FROM valid AS v
    WHERE NOT EXISTS (SELECT 1 FROM scores AS x WHERE x.student_id = v.student_id AND x.assignment_id = v.assignment_id)
),
f AS (
    SELECT *, row_number() OVER (PARTITION BY student_id, assignment_id ORDER BY submitted_at, submission_id) AS rn
    FROM ok
)
SELECT (SELECT coalesce(max(score_id), 0) FROM scores)
       + row_number() OVER (ORDER BY submitted_at, submission_id) AS score_id,
       submission_id, assignment_id, student_id, course_id, score
FROM f WHERE rn = 1
