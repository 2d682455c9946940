WITH p AS (
    SELECT student_id, strip_accents(lower(trim(email, ' '))) AS email,
           strip_accents(lower(trim(first_name, ' ') || ' ' || trim(last_name, ' '))) AS name
    FROM students
),
pairs AS (
    SELECT a.student_id AS student_id_1, b.student_id AS student_id_2,
           coalesce(levenshtein(a.email, b.email) <= 1, false) AS email_alike, coalesce(levenshtein(a.name, b.name) <= 1, false) AS name_close
    FROM p AS a JOIN p AS b ON a.student_id < b.student_id
     AND (abs(length(a.email) - length(b.email)) <= 1 OR abs(length(a.name) - length(b.name)) <= 1)
    WHERE email_alike OR name_close
),
together AS (
    SELECT DISTINCT student_id_1, student_id_2 FROM pairs
    JOIN enrollments AS a ON a.student_id = student_id_1 JOIN enrollments AS b ON b.student_id = student_id_2 AND a.course_id = b.course_id
)
SELECT student_id_1, student_id_2, email_alike, name_close AND t.student_id_1 IS NOT NULL AS name_alike
FROM pairs LEFT JOIN together AS t USING (student_id_1, student_id_2)
WHERE email_alike OR t.student_id_1 IS NOT NULL
