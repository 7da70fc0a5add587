SELECT group_id, attack_scenario_id, count(*) AS attempts
FROM exercise_rows WHERE group_id IS NOT NULL AND attack_scenario_id IS NOT NULL
GROUP BY ALL HAVING count(*) >= 5
