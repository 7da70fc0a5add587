SELECT g.id AS group_id, g.instructor_id, count(s.id) AS required,
    count(e.group_id) AS attempted, min(s.id) FILTER (e.group_id IS NULL) AS next_scenario_id,
    required > 0 AND attempted = required AS completed
FROM student_groups g
LEFT JOIN attack_scenarios s USING (instructor_id)
LEFT JOIN (SELECT DISTINCT group_id, attack_scenario_id FROM exercises) e
    ON e.group_id = g.id AND e.attack_scenario_id = s.id
WHERE g.instructor_id IN (SELECT id FROM instructors)
GROUP BY 1, 2
