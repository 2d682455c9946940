WITH s AS (SELECT DISTINCT * FROM scores),
j AS (
    SELECT s.score_id, s.assignment_id, s.student_id, s.score AS old_score,
           (CASE WHEN s.score IS NULL THEN NULL ELSE least(s.score + 2.00, a.max_points) END)::DECIMAL(7, 2) AS new_score
    FROM s JOIN (SELECT DISTINCT assignment_id, max_points FROM assignments) AS a USING (assignment_id)
)
SELECT score_id, assignment_id, student_id, old_score, new_score,
       coalesce(new_score <> old_score, false) AS changed
FROM j
