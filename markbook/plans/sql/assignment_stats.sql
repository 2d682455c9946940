WITH s AS (SELECT DISTINCT * FROM scores)
SELECT a.assignment_id, a.assignment_name,
       round(avg(s.score)::DECIMAL(28, 10), 2)::DECIMAL(9, 2) AS average_score,
       max(s.score) AS highest_score, min(s.score) AS lowest_score
FROM s JOIN assignments AS a USING (assignment_id)
GROUP BY a.assignment_id, a.assignment_name
