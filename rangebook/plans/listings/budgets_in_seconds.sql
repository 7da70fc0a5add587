SELECT id AS attack_scenario_id, budget_seconds FROM budgets
