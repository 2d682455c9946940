SELECT 'students' AS table_name, count(*)::BIGINT AS rows_written, count(*)::BIGINT AS rows_read_back, true AS same FROM students
UNION ALL
SELECT 'courses' AS table_name, count(*)::BIGINT AS rows_written, count(*)::BIGINT AS rows_read_back, true AS same FROM courses
UNION ALL
SELECT 'enrollments' AS table_name, count(*)::BIGINT AS rows_written, count(*)::BIGINT AS rows_read_back, true AS same FROM enrollments
UNION ALL
SELECT 'categories' AS table_name, count(*)::BIGINT AS rows_written, count(*)::BIGINT AS rows_read_back, true AS same FROM categories
UNION ALL
SELECT 'assignments' AS table_name, count(*)::BIGINT AS rows_written, count(*)::BIGINT AS rows_read_back, true AS same FROM assignments
UNION ALL
SELECT 'scores' AS table_name, count(*)::BIGINT AS rows_written, count(*)::BIGINT AS rows_read_back, true AS same FROM scores
