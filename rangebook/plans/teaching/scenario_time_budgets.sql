SELECT b.id AS attack_scenario_id, budget_seconds, count(e.id) AS attempts,
    if(budget_seconds IS NULL, NULL, count(*) FILTER (micros < budget_seconds * 1000000)) AS early,
    if(budget_seconds IS NULL, NULL, count(*) FILTER (micros = budget_seconds * 1000000))
        AS on_budget,
    if(budget_seconds IS NULL, NULL, count(*) FILTER (micros > budget_seconds * 1000000))
        AS overrun,
    list(micros ORDER BY micros)[(count(*) + 1) // 2] // 1000000 AS median_seconds
FROM budgets b LEFT JOIN timed_exercises e ON e.attack_scenario_id = b.id
GROUP BY 1, 2
