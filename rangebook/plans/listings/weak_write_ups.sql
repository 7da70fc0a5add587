SELECT id AS grade_id, report_id, exercise_grade, report_grade
FROM finals WHERE exercise_grade >= 10 AND report_grade < 10
