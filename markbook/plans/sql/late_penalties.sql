WITH win AS (
    SELECT w.student_id, w.assignment_id, w.course_id, w.score, coalesce(w.score_id, -w.submission_id) AS score_id,
           greatest(0, coalesce(epoch_us(f.submitted_at) // 86400000000 - date_diff('day', DATE '1970-01-01', a.due_date), 0)) AS days
    FROM {merge_score_submissions} AS w
    JOIN (SELECT DISTINCT submission_id, submitted_at FROM score_submissions) AS f USING (submission_id)
    JOIN assignments AS a USING (assignment_id)
),
reduced AS (
    WITH scores AS (
        SELECT score_id, assignment_id, student_id, score
        FROM main.scores AS b
        WHERE NOT EXISTS (SELECT 1 FROM win WHERE win.student_id = b.student_id AND win.assignment_id = b.assignment_id)
        UNION ALL
        SELECT score_id, assignment_id, student_id,
               (((score * 100)::BIGINT * greatest(0, 100 - 10 * days) + 50) // 100 / 100)::DECIMAL(7, 2)
        FROM win
    )
    SELECT course_id, student_id, final_grade AS reduced_grade FROM {final_grades}
),
late AS (SELECT course_id, student_id, count(*) AS late_scores, sum(days)::BIGINT AS days_late FROM win WHERE days > 0 GROUP BY ALL)
SELECT course_id, student_id, coalesce(late_scores, 0) AS late_scores, coalesce(days_late, 0) AS days_late, final_grade, reduced_grade
FROM {live_final_grades} JOIN reduced USING (course_id, student_id) LEFT JOIN late USING (course_id, student_id)
