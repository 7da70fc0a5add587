SELECT e.id AS exercise_id,
    CASE sign(t.micros - b.budget_seconds * 1000000)
        WHEN -1 THEN 'early' WHEN 0 THEN 'on_budget' WHEN 1 THEN 'overrun' ELSE 'unknown'
    END AS pace
FROM exercise_rows e
LEFT JOIN timed_exercises t ON t.id = e.id
LEFT JOIN budgets b ON b.id = e.attack_scenario_id
