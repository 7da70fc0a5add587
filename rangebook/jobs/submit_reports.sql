WITH judged AS (
    SELECT *, CASE
        WHEN contains(unreadable, 'submitted_at') THEN 'unreadable'
        WHEN exercise_id IS NULL OR student_id IS NULL OR coalesce(content, 'NULL') = 'NULL'
            OR submitted_at_value IS NULL OR status = 'NULL' THEN 'missing_value'
        WHEN status NOT IN (FROM statuses) THEN 'bad_status'
        WHEN exercise_id NOT IN (SELECT id FROM exercises)
            OR student_id NOT IN (SELECT id FROM students) THEN 'unknown_parent'
        ELSE 'accepted' END AS outcome
    FROM requests WHERE verb = 'insert' AND target_table = 'reports'
),
appended AS (
    SELECT request_id,
        (SELECT coalesce(max(id), 0) FROM reports) + row_number() OVER (ORDER BY request_id)
            AS new_id,
        coalesce(status, 'submitted') AS status, submitted_at_value AS submitted_at,
        length(content) AS content_chars
    FROM judged WHERE outcome = 'accepted'
)
FROM (SELECT request_id, outcome FROM judged) LEFT JOIN appended USING (request_id)
