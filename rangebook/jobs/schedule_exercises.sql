WITH judged AS (
    SELECT request_id, statement_id, (
        end_time_value > start_time_value
        AND attack_scenario_id IN (SELECT id FROM attack_scenarios)
        AND (group_id IS NULL OR group_id IN (SELECT id FROM student_groups))
        AND (vm_id IS NULL OR vm_id IN (SELECT id FROM vms))
    ) IS NOT TRUE AS is_bad
    FROM requests WHERE verb = 'insert' AND target_table = 'exercises'
),
appended AS (
    SELECT request_id,
        (SELECT coalesce(max(id), 0) FROM exercises) + row_number() OVER (ORDER BY request_id)
            AS new_id
    FROM judged WHERE statement_id NOT IN (SELECT statement_id FROM judged WHERE is_bad)
)
SELECT statement_id, count(*) AS row_count, count(*) FILTER (is_bad) AS bad_rows,
    min(request_id) FILTER (is_bad) AS first_bad_request, bad_rows = 0 AS stored,
    min(new_id) AS first_new_id
FROM judged LEFT JOIN appended USING (request_id) GROUP BY statement_id
