WITH valid AS (
    SELECT DISTINCT f.submission_id, f.student_id, f.assignment_id, f.score, f.submitted_at
    FROM score_submissions AS f
    JOIN assignments AS a ON a.assignment_id = f.assignment_id AND a.course_id = f.course_id
    JOIN enrollments AS e ON e.student_id = f.student_id AND e.course_id = f.course_id
    WHERE f.score >= 0 AND f.score <= a.max_points
),
versions AS (
    SELECT student_id, assignment_id,
           row_number() OVER (PARTITION BY student_id, assignment_id ORDER BY submitted_at, submission_id) AS version,
           score, submission_id, submitted_at AS valid_from
    FROM valid
    UNION ALL
    SELECT student_id, assignment_id, 0, arg_min({'s': score}, score_id).s, NULL, NULL
    FROM scores GROUP BY student_id, assignment_id
)
SELECT student_id, assignment_id, version::BIGINT AS version,
       score, submission_id, valid_from,
       lead(valid_from) OVER (PARTITION BY student_id, assignment_id ORDER BY version) AS valid_to
FROM versions
