SELECT attack_scenario_id, student_id, first_name, last_name, final_scenario_grade
FROM gradebook
WINDOW scenario AS (PARTITION BY attack_scenario_id)
QUALIFY final_scenario_grade = max(final_scenario_grade) OVER scenario
    AND min(scenario_grade) OVER scenario * count(scenario_grade) OVER ()
        < sum(scenario_grade) OVER ()
ORDER BY scenario_grade NULLS LAST
