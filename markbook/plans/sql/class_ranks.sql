SELECT course_id, student_id, final_grade,
       rank() OVER (PARTITION BY course_id ORDER BY final_grade DESC) AS class_rank,
       count(*) OVER (PARTITION BY course_id) AS class_size
FROM {final_grades} WHERE final_grade IS NOT NULL
