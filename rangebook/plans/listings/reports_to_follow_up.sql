SELECT id AS report_id, submitted_by AS student_id, status FROM report_rows
WHERE status IS NULL OR (status IN ('submitted', 'under_review') AND coalesce(content, '') = '')
