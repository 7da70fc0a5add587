WITH scored AS (
    FROM graded_work
    WHERE cents IS NOT NULL AND group_id IS NOT NULL AND attack_scenario_id IS NOT NULL
        AND start_time IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY exercise_id)
),
ordered AS (
    SELECT *, lag(final_grade) OVER history AS previous, row_number() OVER history AS place
    FROM scored
    WINDOW history AS (PARTITION BY group_id, attack_scenario_id ORDER BY start_time, exercise_id)
)
SELECT group_id, attack_scenario_id, count(*) AS attempts,
    arg_min(final_grade, place) AS first_score, arg_max(final_grade, place) AS last_score,
    max(final_grade) AS best_score, count(*) FILTER (final_grade > previous) AS improved
FROM ordered GROUP BY ALL HAVING count(*) > 1
