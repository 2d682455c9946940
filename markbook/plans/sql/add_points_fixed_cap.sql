WITH s AS (SELECT DISTINCT * FROM scores),
j AS (
    SELECT s.score_id, s.assignment_id, s.student_id, s.score AS old_score,
           (CASE WHEN s.score IS NULL THEN NULL ELSE least(s.score + 2.00, 100.00) END)::DECIMAL(7, 2) AS new_score, o.max_points AS own_max
    FROM s JOIN (SELECT DISTINCT assignment_id, max_points FROM assignments) AS a USING (assignment_id)
    LEFT JOIN (SELECT DISTINCT assignment_id, course_id, max_points FROM assignments) AS o
      ON o.assignment_id = s.assignment_id AND o.course_id = s.course_id
)
SELECT score_id, assignment_id, student_id, old_score, new_score,
       coalesce(new_score <> old_score, false) AS changed,
       (old_score IS NOT NULL AND coalesce(new_score > own_max, false)) AS above_max
FROM j
