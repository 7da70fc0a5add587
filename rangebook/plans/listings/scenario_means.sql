SELECT attack_scenario_id,
    ((2 * sum(cents) + count(cents)) // nullif(2 * count(cents), 0) * 0.01)::DECIMAL(4, 2)
        AS average_grade
FROM graded_work WHERE attack_scenario_id IS NOT NULL GROUP BY 1
