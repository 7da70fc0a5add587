SELECT * FROM (
    SELECT e.id AS exercise_id, group_id, end_time + INTERVAL 7 DAY AS due_at,
        (SELECT min(submitted_at) FROM reports r WHERE r.exercise_id = e.id) AS first_report_at
    FROM timed_exercises e
)
WHERE due_at < (SELECT max(submitted_at) FROM reports)
    AND (first_report_at IS NULL OR first_report_at > due_at)
