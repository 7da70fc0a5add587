WITH targets(target_table, id, blocking, reports, bonuses) AS (
    SELECT 'reports', r.id, (SELECT count(*) FROM grade_rows WHERE report_id = r.id), 1, 0
    FROM report_rows r
    UNION ALL
    SELECT 'students', s.id,
        (SELECT count(*) FROM grade_rows JOIN report_rows r ON r.id = report_id
            WHERE submitted_by = s.id),
        (SELECT count(*) FROM report_rows WHERE submitted_by = s.id),
        (SELECT count(*) FROM bonus_rows WHERE student_id = s.id)
    FROM students s
)
SELECT request_id, r.target_table,
    CASE WHEN t.id IS NULL THEN 'not_found' WHEN blocking > 0 THEN 'blocked' ELSE 'deleted' END
        AS outcome,
    coalesce(blocking, 0) AS blocking_grades,
    if(outcome = 'deleted', t.reports, 0) AS reports_removed,
    if(outcome = 'deleted', t.bonuses, 0) AS bonuses_removed
FROM requests r
LEFT JOIN targets t ON t.target_table = r.target_table
    AND t.id = if(r.target_table = 'reports', r.report_id, r.student_id)
WHERE verb = 'delete' AND r.target_table IN ('reports', 'students')
