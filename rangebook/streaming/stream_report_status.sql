SELECT r.id AS report_id, coalesce(arg_max(c.status, request_id), r.status) AS status,
    max(request_id) AS last_request_id, count(request_id) AS changes
FROM report_rows r
LEFT JOIN (
    FROM requests WHERE verb = 'update' AND target_table = 'reports' AND status IN (FROM statuses)
) c ON c.report_id = r.id
GROUP BY r.id, r.status
