WITH s AS (SELECT DISTINCT score_id, assignment_id, score FROM scores WHERE score IS NOT NULL),
j AS (SELECT s.assignment_id, s.score, a.max_points FROM s JOIN assignments AS a USING (assignment_id)
      WHERE a.max_points <> 0)
SELECT assignment_id,
       (CASE WHEN score / max_points < 0 THEN -1
             WHEN score = max_points THEN 9
             WHEN score / max_points > 1 THEN 10
             ELSE floor(score * 10 / max_points) END)::INTEGER AS bucket,
       count(*)::BIGINT AS scores
FROM j GROUP BY ALL
