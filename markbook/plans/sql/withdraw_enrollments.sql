WITH q AS (
    SELECT *, row_number() OVER (PARTITION BY student_id, course_id ORDER BY requested_at, request_id) AS turn
    FROM (SELECT DISTINCT * FROM withdrawal_requests)
),
e AS (SELECT student_id, course_id, count(*) AS held FROM enrollments GROUP BY ALL),
s AS (SELECT student_id, course_id, count(DISTINCT score_id) AS scored FROM scores GROUP BY ALL)
SELECT request_id, student_id, course_id, held IS NOT NULL AND turn = 1 AS accepted,
       CASE WHEN turn = 1 THEN coalesce(held, 0) ELSE 0 END AS enrollments_removed,
       CASE WHEN turn = 1 AND held IS NOT NULL THEN coalesce(scored, 0) ELSE 0 END AS scores_archived
FROM q LEFT JOIN e USING (student_id, course_id) LEFT JOIN s USING (student_id, course_id)
