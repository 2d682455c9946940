WITH RECURSIVE q AS (
    SELECT *, row_number() OVER (PARTITION BY student_id, course_id ORDER BY requested_at, leaves, request_id) AS turn FROM (
        SELECT DISTINCT *, 0 AS leaves FROM enrollment_requests
        WHERE student_id IN (SELECT student_id FROM students) AND course_id IN (SELECT course_id FROM courses)
        UNION ALL SELECT DISTINCT *, 1 FROM withdrawal_requests
    )
),
run AS (  -- each pair's requests one after the other
    SELECT DISTINCT student_id, course_id, 0::BIGINT AS turn, (student_id, course_id) IN (SELECT (student_id, course_id) FROM enrollments) AS enrolled,
           NULL::BIGINT AS request_id, false AS accepted, 0 AS leaves, NULL::TIMESTAMPTZ AS requested_at
    FROM q
    UNION ALL
    SELECT q.student_id, q.course_id, q.turn, q.leaves = 0, q.request_id, run.enrolled = (q.leaves = 1), q.leaves, q.requested_at
    FROM run JOIN q ON q.student_id = run.student_id AND q.course_id = run.course_id AND q.turn = run.turn + 1
),
new AS (
    SELECT *, (SELECT coalesce(max(enrollment_id), 0) FROM enrollments) + row_number() OVER (ORDER BY requested_at, request_id) AS enrollment_id
    FROM run WHERE accepted AND leaves = 0
),
gone AS (SELECT student_id, course_id, max(turn) AS turn FROM run WHERE accepted AND leaves = 1 GROUP BY ALL),
now AS (
    SELECT enrollment_id, student_id, course_id, NULL::BIGINT AS request_id FROM enrollments ANTI JOIN gone USING (student_id, course_id)
    UNION ALL
    SELECT enrollment_id, student_id, course_id, request_id FROM new LEFT JOIN gone USING (student_id, course_id)
    WHERE gone.turn IS NULL OR new.turn > gone.turn
),
kept AS (
    SELECT student_id, course_id, count(DISTINCT score_id) AS n FROM scores ANTI JOIN gone USING (student_id, course_id) GROUP BY ALL
)
SELECT enrollment_id, student_id, course_id, request_id, coalesce(n, 0) AS scores_kept FROM now LEFT JOIN kept USING (student_id, course_id)
