SELECT id AS report_id, submitted_by AS student_id, submitted_at::DATE AS submitted_on,
    length(content) AS content_chars
FROM report_rows
