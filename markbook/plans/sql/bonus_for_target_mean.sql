WITH s AS (
    SELECT assignment_id, least(score, max_points) * 100 AS got, max_points * 100 AS most
    FROM (SELECT DISTINCT score_id, assignment_id, score FROM scores) JOIN assignments USING (assignment_id)
    WHERE score IS NOT NULL AND max_points > 0
),
a AS (
    SELECT assignment_id, most::BIGINT AS most, count(*) AS scored, list(got::BIGINT) AS got FROM s GROUP BY assignment_id, most
),
b AS (  -- every bonus from none to full marks
    SELECT *, list_filter(range(0, most + 1 - least(0, list_min(got))),
        lambda x: list_sum(list_transform(got, lambda g: least(g + x, most))) * 100 >= 80 * most * scored)[1] AS bonus
    FROM a
)
SELECT assignment_id, scored, (bonus / 100)::DECIMAL(10, 2) AS bonus,
       round((list_sum(list_transform(got, lambda g: least(g + bonus, most)))::DECIMAL(28, 0) / scored)::DECIMAL(28, 9) / 100, 2)::DECIMAL(10, 2) AS mean_after
FROM b
