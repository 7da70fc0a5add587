WITH judged AS (
    SELECT request_id, if(bonus_grade IS NULL, 0, bonus_grade_value) AS claimed, CASE
        WHEN contains(unreadable, 'bonus_grade') THEN 'unreadable'
        WHEN claimed = 5 THEN 'max_reached'
        WHEN claimed IS NULL OR claimed > 5 OR e.id IS NULL THEN 'not_early'
        WHEN student_id IS NULL THEN 'missing_value'
        WHEN claimed + 1 NOT BETWEEN -5 AND 5 THEN 'out_of_range'
        WHEN student_id NOT IN (SELECT id FROM students) THEN 'unknown_parent'
        ELSE 'accepted' END AS outcome
    FROM requests r LEFT JOIN early_exercises e ON e.id = r.exercise_id
    WHERE verb = 'insert' AND target_table = 'bonus_grades'
),
appended AS (
    SELECT request_id,
        (SELECT coalesce(max(id), 0) FROM bonus_grades) + row_number() OVER (ORDER BY request_id)
            AS new_id,
        (claimed + 1)::DECIMAL(4, 2) AS stored_bonus
    FROM judged WHERE outcome = 'accepted'
)
FROM (SELECT request_id, outcome FROM judged) LEFT JOIN appended USING (request_id)
