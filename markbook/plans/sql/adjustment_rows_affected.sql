WITH RECURSIVE adj AS (
    SELECT p.*, row_number() OVER (ORDER BY p.adjustment_id) AS k
    FROM point_adjustments AS p WHERE p.assignment_id IN (SELECT assignment_id FROM assignments)
),
base AS (
    SELECT b.score_id, b.assignment_id, b.student_id, b.score, m.max_points, st.last_name
    FROM (SELECT DISTINCT score_id, assignment_id, student_id, score FROM scores WHERE score IS NOT NULL) AS b
    JOIN (SELECT DISTINCT assignment_id, max_points FROM assignments) AS m USING (assignment_id)
    LEFT JOIN students AS st USING (student_id)
),
steps(k, score_id, v, hit, changed) AS (
    SELECT 0::BIGINT, score_id, score, false, false FROM base
    UNION ALL
    SELECT x.k, x.score_id,
           CASE WHEN x.hit THEN least(x.v + x.points, x.max_points) ELSE x.v END,
           x.hit,
           x.hit AND least(x.v + x.points, x.max_points) <> x.v
    FROM (
        SELECT a.k, st.score_id, st.v, a.points, b.max_points,
               a.assignment_id = b.assignment_id
               AND (a.last_name_contains IS NULL
                    OR coalesce(contains(lower(strip_accents(b.last_name)), lower(strip_accents(a.last_name_contains))), false)) AS hit
        FROM steps AS st JOIN adj AS a ON a.k = st.k + 1 JOIN base AS b USING (score_id)
    ) AS x
)
SELECT p.adjustment_id,
       coalesce(sum(CASE WHEN st.hit THEN 1 ELSE 0 END), 0)::BIGINT AS rows_matched,
       coalesce(sum(CASE WHEN st.changed THEN 1 ELSE 0 END), 0)::BIGINT AS rows_changed
FROM point_adjustments AS p
LEFT JOIN adj AS a USING (adjustment_id)
LEFT JOIN steps AS st ON st.k = a.k
GROUP BY p.adjustment_id
