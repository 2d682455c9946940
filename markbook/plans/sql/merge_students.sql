WITH m AS (
    SELECT student_id, first_value(student_id) OVER (PARTITION BY lower(strip_accents(email)) ORDER BY student_id) AS merged_into
    FROM students WHERE email IS NOT NULL
),
g AS (SELECT student_id, merged_into FROM m WHERE merged_into IN (SELECT merged_into FROM m WHERE student_id <> merged_into)),
e AS (
    SELECT student_id, count(*) AS enrollments, count(*) FILTER (place > 1) AS enrollments_dropped
    FROM (SELECT student_id, row_number() OVER (PARTITION BY merged_into, course_id ORDER BY enrollment_id) AS place
          FROM enrollments JOIN g USING (student_id))
    GROUP BY student_id
),
s AS (
    SELECT student_id, count(*) AS scores, count(*) FILTER (place > 1) AS scores_dropped
    FROM (SELECT student_id, row_number() OVER (PARTITION BY merged_into, assignment_id ORDER BY score DESC NULLS LAST, score_id) AS place
          FROM (SELECT DISTINCT * FROM scores) JOIN g USING (student_id))
    GROUP BY student_id
)
SELECT student_id, merged_into,
       coalesce(enrollments, 0) AS enrollments, coalesce(enrollments_dropped, 0) AS enrollments_dropped,
       coalesce(scores, 0) AS scores, coalesce(scores_dropped, 0) AS scores_dropped
FROM g LEFT JOIN e USING (student_id) LEFT JOIN s USING (student_id)
