SELECT id AS attack_scenario_id, type, description, instructor_id
FROM attack_scenarios WHERE level = 'advanced'
