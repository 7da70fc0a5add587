SELECT 'grades' AS table_name, id AS row_id, 'exercise_grade' AS column_name,
    exercise_grade AS bad_value
FROM grade_rows WHERE exercise_grade NOT BETWEEN 0 AND 20
UNION ALL
SELECT 'grades', id, 'report_grade', report_grade
FROM grade_rows WHERE report_grade NOT BETWEEN 0 AND 20
UNION ALL
SELECT 'bonus_grades', id, 'bonus_grade', bonus_grade
FROM bonus_rows WHERE bonus_grade NOT BETWEEN -5 AND 5
