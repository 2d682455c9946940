SELECT course_id, count(*)::BIGINT AS rows_supplied,
       round(sum(new_weight_percentage)::DECIMAL(28, 10), 2)::DECIMAL(9, 2) AS supplied_total_weight
FROM weight_changes GROUP BY course_id
