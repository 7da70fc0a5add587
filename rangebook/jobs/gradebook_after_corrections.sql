SELECT e.attack_scenario_id, m.id AS student_id, m.first_name[:32] AS first_name,
    m.last_name[:32] AS last_name, s.type AS scenario_type, s.level AS scenario_level,
    ((2 * sum(cents) + count(cents)) // nullif(2 * count(cents), 0) * 0.01)::DECIMAL(4, 2)
        AS scenario_grade,
    coalesce(sum(bonus), 0)::DECIMAL(18, 2) AS total_bonus,
    least(20, greatest(0, coalesce(scenario_grade + total_bonus, 0)))::DECIMAL(4, 2)
        AS final_scenario_grade
FROM (
    SELECT exercise_id, (corrected_final * 100)::BIGINT AS cents
    FROM corrected_grades SEMI JOIN good_grades USING (id)
) g
JOIN exercise_rows e ON e.id = g.exercise_id
JOIN attack_scenarios s ON s.id = e.attack_scenario_id
JOIN (FROM students SEMI JOIN good_students USING (id)) m ON m.group_id = e.group_id
LEFT JOIN good_bonuses b ON b.student_id = m.id AND b.exercise_id = e.id
GROUP BY 1, 2, 3, 4, 5, 6
