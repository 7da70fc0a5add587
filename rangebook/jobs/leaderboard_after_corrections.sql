WITH means AS (
    SELECT e.group_id, count(corrected_final) AS n,
        ((sum(200 * corrected_final)::BIGINT + n) // nullif(2 * n, 0) * 0.01)::DECIMAL(4, 2)
            AS new_average
    FROM corrected_grades g JOIN exercise_rows e ON e.id = g.exercise_id
    GROUP BY 1
)
SELECT group_id, average_grade AS old_average, rank AS old_rank, new_average,
    dense_rank() OVER (ORDER BY new_average DESC NULLS FIRST) AS new_rank
FROM leaderboard JOIN means USING (group_id)
QUALIFY old_average IS DISTINCT FROM new_average OR old_rank <> new_rank
