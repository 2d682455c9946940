WITH s AS (SELECT DISTINCT score_id, assignment_id, score FROM scores WHERE score IS NOT NULL),
j AS (SELECT s.assignment_id, s.score, a.max_points,
             least(s.score + 2.00, a.max_points) - s.score AS raised
      FROM s JOIN assignments AS a USING (assignment_id))
SELECT assignment_id, count(*)::BIGINT AS scored,
       count(CASE WHEN score = max_points THEN 1 END)::BIGINT AS at_cap,
       count(CASE WHEN score < max_points AND score + 2.00 > max_points THEN 1 END)::BIGINT AS capped,
       coalesce(sum(CASE WHEN raised > 0 THEN raised END), 0)::DECIMAL(17, 2) AS points_added
FROM j GROUP BY assignment_id
