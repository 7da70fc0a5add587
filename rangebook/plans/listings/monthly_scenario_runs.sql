SELECT attack_scenario_id, date_trunc('month', start_time)::DATE AS month_start,
    count(*) AS exercises
FROM exercise_rows WHERE attack_scenario_id IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL
