SELECT * EXCLUDE (scenario_level, scenario_grade, total_bonus)
FROM gradebook WHERE scenario_level = 'advanced'
ORDER BY final_scenario_grade DESC, attack_scenario_id, student_id LIMIT 5
