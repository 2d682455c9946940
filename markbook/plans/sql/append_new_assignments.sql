WITH req AS (
    SELECT request_id, course_id, category_id, assignment_name,
           coalesce(max_points, 100.00)::DECIMAL(7, 2) AS max_points,
           CASE WHEN regexp_full_match(trim(due_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(due_date), '%Y-%m-%d')::DATE END AS dd, due_date AS due_text, lower(strip_accents(assignment_name)) AS nk
    FROM new_assignments
),
gate AS (SELECT course_id FROM categories GROUP BY course_id HAVING sum(weight_percentage) = 100),
ok AS (
    SELECT req.* FROM req
    WHERE req.course_id IN (SELECT course_id FROM gate)
      AND EXISTS (SELECT 1 FROM categories AS c WHERE c.course_id = req.course_id AND c.category_id = req.category_id)
      AND length(req.assignment_name) <= 100
      AND NOT EXISTS (SELECT 1 FROM assignments AS a WHERE a.course_id = req.course_id AND lower(strip_accents(a.assignment_name)) = req.nk)
      AND req.max_points > 0
      AND (req.due_text IS NULL OR req.dd IS NOT NULL)
),
firsts AS (SELECT * FROM ok WHERE request_id IN (SELECT min(request_id) FROM ok GROUP BY course_id, nk)),
added AS (
    SELECT (SELECT coalesce(max(assignment_id), 0) FROM assignments)
           + row_number() OVER (ORDER BY course_id, request_id) AS assignment_id,
           request_id, course_id, category_id, assignment_name, max_points, dd AS due_date
    FROM firsts
)
SELECT * FROM added
