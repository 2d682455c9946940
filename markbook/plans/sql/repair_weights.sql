WITH sets AS (
    SELECT course_id FROM weight_changes GROUP BY course_id
    HAVING count(*) = count(DISTINCT category_id) AND count(*) FILTER (new_weight_percentage BETWEEN 0 AND 100) = count(*)
),
wanted AS (
    SELECT c.category_id, c.course_id,
           CASE WHEN c.course_id IN (FROM sets) THEN coalesce(w.new_weight_percentage, 0) ELSE c.weight_percentage END AS wanted_weight
    FROM categories AS c LEFT JOIN weight_changes AS w
      ON c.course_id = w.course_id AND c.category_id = w.category_id AND c.course_id IN (FROM sets)
),
shares AS (
    SELECT *, (wanted_weight * 100)::HUGEINT * 10000 AS part, (sum(wanted_weight) OVER (PARTITION BY course_id) * 100)::HUGEINT AS total,
           min(wanted_weight) OVER (PARTITION BY course_id) AS least
    FROM wanted
),
cut AS (
    SELECT *, part // total AS share, row_number() OVER (PARTITION BY course_id ORDER BY part % total DESC, category_id) AS place
    FROM shares WHERE least >= 0 AND total > 0 AND total <> 10000
)
SELECT category_id, course_id, wanted_weight::DECIMAL(5, 2) AS wanted_weight,
       ((share + (place <= 10000 - sum(share) OVER (PARTITION BY course_id))::INT) / 100)::DECIMAL(5, 2) AS repaired_weight
FROM cut
