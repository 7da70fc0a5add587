SELECT l.group_id, l.rank, l.average_grade, count(DISTINCT v.student_id) AS graded_students,
    max(final_scenario_grade) AS best_result, min(final_scenario_grade) AS worst_result
FROM leaderboard l
LEFT JOIN students s USING (group_id)
LEFT JOIN gradebook v ON v.student_id = s.id
GROUP BY ALL
