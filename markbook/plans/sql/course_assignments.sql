SELECT assignment_id, course_id, category_id, assignment_name, max_points, due_date FROM assignments
