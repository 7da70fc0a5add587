SELECT g.id, exercise_mark AS exercise_grade, report_mark AS report_grade,
    corrected_final AS final_grade, count(*) FILTER (is_applied) AS applied,
    count(*) FILTER (NOT is_applied) AS rejected
FROM corrected_grades g LEFT JOIN corrections c ON c.grade_id = g.id
GROUP BY 1, 2, 3, 4
