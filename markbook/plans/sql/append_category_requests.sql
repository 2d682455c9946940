WITH r AS (SELECT *, lower(strip_accents(category_name)) AS nk FROM category_requests),
bad AS (
    SELECT course_id FROM r
    WHERE course_id NOT IN (SELECT course_id FROM courses)
       OR weight_percentage < 0 OR weight_percentage > 100
       OR length(category_name) > 50
       OR EXISTS (SELECT 1 FROM categories AS c WHERE c.course_id = r.course_id AND lower(strip_accents(c.category_name)) = r.nk)
    UNION
    SELECT course_id FROM r GROUP BY course_id, nk HAVING count(*) > 1
    UNION
    SELECT x.course_id
    FROM (SELECT course_id, sum(weight_percentage) AS req FROM r GROUP BY course_id) AS x
    LEFT JOIN (SELECT course_id, sum(weight_percentage) AS st FROM categories GROUP BY course_id) AS y USING (course_id)
    WHERE coalesce(y.st, 0) + x.req > 100
),
acc AS (SELECT * FROM r WHERE course_id NOT IN (SELECT course_id FROM bad))
SELECT (SELECT coalesce(max(category_id), 0) FROM categories)
       + row_number() OVER (ORDER BY course_id, request_id) AS category_id,
       request_id, course_id, category_name, weight_percentage
FROM acc
