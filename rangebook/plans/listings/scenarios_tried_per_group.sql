SELECT group_id, count(DISTINCT attack_scenario_id) AS scenarios
FROM exercises WHERE group_id IS NOT NULL GROUP BY 1
