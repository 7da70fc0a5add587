SELECT exercise_id, max(final_grade) AS best_grade
FROM finals WHERE exercise_id IS NOT NULL GROUP BY 1
