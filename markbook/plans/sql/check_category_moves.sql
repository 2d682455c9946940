WITH v AS (
    SELECT 'weight_changes' AS table_name, 'category_moved' AS rule, w.change_id::VARCHAR AS row_key
    FROM weight_changes AS w JOIN categories AS c ON c.category_id = w.category_id
    WHERE c.course_id <> w.course_id
)
SELECT DISTINCT table_name, rule, row_key, CASE
        WHEN rule = 'no_categories' THEN 'course has no category'
        WHEN rule = 'weights_not_100' THEN 'course weights do not total 100'
        WHEN rule = 'weights_exceed_100' THEN 'course weights would total above 100'
        WHEN rule = 'category_moved' THEN 'category would move to another course'
        WHEN rule = 'score_course_mismatch' THEN 'assignment is not in the score''s course'
        WHEN rule = 'score_above_max' THEN 'score above the assignment''s max_points'
        WHEN rule = 'unknown_assignment' THEN 'assignment does not exist'
        WHEN rule = 'invalid_due_date' THEN 'due date is not a valid yyyy-mm-dd date'
        WHEN starts_with(rule, 'nn_') THEN 'required value is null'
        WHEN starts_with(rule, 'type_') THEN 'text longer than its declared limit'
        WHEN starts_with(rule, 'pk_') THEN 'id occurs in more than one row'
        WHEN starts_with(rule, 'uq_') THEN 'unique key shared with another row'
        WHEN starts_with(rule, 'fk_') THEN 'referenced row does not exist'
        WHEN starts_with(rule, 'chk_') THEN 'value outside its declared range'
        ELSE rule
    END AS detail
FROM v
