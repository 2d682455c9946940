WITH s AS (SELECT DISTINCT submission_id, course_id, student_id, submitted_at FROM score_submissions)
SELECT course_id,
       to_timestamp((epoch_us(submitted_at) // 86400000000) * 86400) AS window_start,
       count(DISTINCT submission_id)::BIGINT AS submissions,
       count(DISTINCT student_id)::BIGINT AS students
FROM s GROUP BY ALL
