WITH s AS (SELECT DISTINCT * FROM scores),
sa AS (SELECT s.score_id, s.student_id, s.score, a.course_id FROM s JOIN assignments AS a USING (assignment_id)),
e AS (SELECT course_id, count(DISTINCT student_id) AS n FROM enrollments GROUP BY course_id),
w AS (SELECT course_id, count(*) AS n FROM assignments GROUP BY course_id),
x AS (SELECT course_id, count(*) AS rows_, count(DISTINCT CASE WHEN score IS NOT NULL THEN student_id END) AS st
      FROM sa GROUP BY course_id)
SELECT c.course_id,
       coalesce(e.n, 0)::BIGINT AS enrolled_students,
       coalesce(w.n, 0)::BIGINT AS assignment_count,
       coalesce(x.rows_, 0)::BIGINT AS score_rows,
       coalesce(x.st, 0)::BIGINT AS scored_students
FROM courses AS c
LEFT JOIN e USING (course_id) LEFT JOIN w USING (course_id) LEFT JOIN x USING (course_id)
