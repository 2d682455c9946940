SELECT request_id,
       (SELECT coalesce(max(assignment_id), 0) FROM assignments) + row_number() OVER (ORDER BY course_id, request_id) AS assignment_id
FROM new_assignments
