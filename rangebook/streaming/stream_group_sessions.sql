WITH flagged AS (
    SELECT *, (start_time <= INTERVAL 60 MINUTE + max(end_time) OVER (
        PARTITION BY group_id ORDER BY start_time, id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT TRUE AS opens
    FROM timed_exercises WHERE group_id IS NOT NULL
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY group_id ORDER BY start_time, id) AS sitting
    FROM flagged
)
SELECT group_id, min(start_time) AS session_start, max(end_time) AS session_end,
    count(*) AS exercise_count
FROM numbered GROUP BY group_id, sitting
