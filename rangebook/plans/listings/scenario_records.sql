SELECT attack_scenario_id, id AS grade_id, group_id, final_grade
FROM graded_work WHERE attack_scenario_id IS NOT NULL
QUALIFY final_grade = max(final_grade) OVER (PARTITION BY attack_scenario_id)
