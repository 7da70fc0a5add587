SELECT id AS grade_id, (0.6 * exercise_grade)::DECIMAL(6, 4) AS exercise_points,
    (0.4 * report_grade)::DECIMAL(6, 4) AS report_points, final_grade
FROM valid_grades
