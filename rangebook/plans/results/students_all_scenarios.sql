SELECT first_name || ' ' || last_name AS student_full_name
FROM members
WHERE group_id IN (
    SELECT group_id FROM exercises
    WHERE attack_scenario_id IN (SELECT id FROM attack_scenarios)
    GROUP BY group_id
    HAVING count(DISTINCT attack_scenario_id) = (SELECT count(*) FROM attack_scenarios)
)
