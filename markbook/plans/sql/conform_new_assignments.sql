SELECT request_id, course_id, category_id, assignment_name,
       coalesce(max_points, 100.00)::DECIMAL(7, 2) AS max_points,
       CASE WHEN regexp_full_match(trim(due_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(due_date), '%Y-%m-%d')::DATE END AS due_date,
       (due_date IS NULL OR CASE WHEN regexp_full_match(trim(due_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(due_date), '%Y-%m-%d')::DATE END IS NOT NULL) AS due_date_ok
FROM new_assignments
