WITH required AS (SELECT id FROM attack_scenarios WHERE level = 'beginner')
SELECT group_id FROM exercises
WHERE attack_scenario_id IN (FROM required) AND group_id IN (SELECT id FROM student_groups)
GROUP BY group_id HAVING count(DISTINCT attack_scenario_id) = (SELECT count(*) FROM required)
