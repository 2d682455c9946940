WITH letters(letter, cutoff) AS (
    VALUES ('A', 90::DECIMAL(5, 2)), ('B', 80::DECIMAL(5, 2)), ('C', 70::DECIMAL(5, 2)), ('D', 60::DECIMAL(5, 2))
)
SELECT course_id, letter, cutoff, count(*) AS graded_students,
       count(*) FILTER (final_grade >= cutoff - 0.5 AND final_grade < cutoff) AS just_below,
       count(*) FILTER (final_grade >= cutoff AND final_grade <= cutoff + 0.5) AS just_above,
       count(*) FILTER (final_grade BETWEEN cutoff - 0.5 AND cutoff + 0.5) AS students_near
FROM {final_grades}, letters WHERE final_grade IS NOT NULL
GROUP BY course_id, letter, cutoff
