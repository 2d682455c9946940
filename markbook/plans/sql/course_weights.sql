SELECT course_id, category_id, category_name, weight_percentage FROM categories
