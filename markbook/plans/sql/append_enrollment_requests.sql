WITH r AS (SELECT DISTINCT * FROM enrollment_requests),
ok AS (
    SELECT r.* FROM r
    WHERE r.student_id IN (SELECT student_id FROM students)
      AND r.course_id IN (SELECT course_id FROM courses)
      AND NOT EXISTS (SELECT 1 FROM enrollments AS e WHERE e.student_id = r.student_id AND e.course_id = r.course_id)
),
f AS (
    SELECT *, row_number() OVER (PARTITION BY student_id, course_id ORDER BY requested_at, request_id) AS rn FROM ok
)
SELECT (SELECT coalesce(max(enrollment_id), 0) FROM enrollments)
       + row_number() OVER (ORDER BY requested_at, request_id) AS enrollment_id,
       request_id, student_id, course_id
FROM f WHERE rn = 1
