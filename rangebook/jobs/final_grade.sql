SELECT g.id, g.exercise_id,
    CASE WHEN g.exercise_grade IS NULL THEN 'missing_value'
        WHEN v.id IS NULL THEN 'out_of_range' ELSE 'accepted' END AS outcome,
    v.final_grade
FROM grade_rows g LEFT JOIN valid_grades v ON v.id = g.id
