SELECT b.id, b.student_id, b.exercise_id,
    CASE WHEN bonus_grade = 5 THEN 'max_reached'
        WHEN bonus_grade IS NULL OR bonus_grade > 5 OR e.id IS NULL THEN 'not_early'
        WHEN bonus_grade + 1 NOT BETWEEN -5 AND 5 THEN 'out_of_range'
        ELSE 'accepted' END AS outcome,
    if(outcome = 'accepted', bonus_grade + 1, NULL)::DECIMAL(4, 2) AS stored_bonus
FROM bonus_rows b LEFT JOIN early_exercises e ON e.id = b.exercise_id
