WITH judged AS (
    SELECT g.id, g.report_grade,
        CASE WHEN s.level IS DISTINCT FROM 'advanced' THEN 'untouched'
            WHEN g.exercise_grade + 1.5 > 20 THEN 'rejected' ELSE 'updated' END AS outcome,
        (g.exercise_grade + if(outcome = 'updated', 1.5, 0))::DECIMAL(4, 2) AS mark
    FROM valid_grades g
    LEFT JOIN exercise_rows e ON e.id = g.exercise_id
    LEFT JOIN attack_scenarios s ON s.id = e.attack_scenario_id
)
SELECT id, outcome, mark AS exercise_grade, report_grade,
    round(0.6 * mark + 0.4 * report_grade, 2)::DECIMAL(4, 2) AS final_grade
FROM judged
