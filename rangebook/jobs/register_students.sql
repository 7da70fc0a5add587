WITH judged AS (
    SELECT *, CASE
        WHEN contains(unreadable, 'date_birth') THEN 'unreadable'
        WHEN length(rtrim(first_name, ' ')) > 32 OR length(rtrim(last_name, ' ')) > 32
            THEN 'too_long'
        WHEN 'NULL' IN (coalesce(first_name, 'NULL'), coalesce(last_name, 'NULL'))
            OR date_birth_value IS NULL THEN 'missing_value'
        WHEN group_id IS NOT NULL AND group_id NOT IN (SELECT id FROM student_groups)
            THEN 'unknown_parent'
        ELSE 'accepted' END AS outcome
    FROM requests WHERE verb = 'insert' AND target_table = 'students'
),
appended AS (
    SELECT request_id,
        (SELECT coalesce(max(id), 0) FROM students) + row_number() OVER (ORDER BY request_id)
            AS new_id,
        first_name[:32] AS first_name, last_name[:32] AS last_name,
        date_birth_value AS date_birth, group_id
    FROM judged WHERE outcome = 'accepted'
)
FROM (SELECT request_id, outcome FROM judged) LEFT JOIN appended USING (request_id)
