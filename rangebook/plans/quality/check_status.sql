SELECT id, status FROM report_rows WHERE status NOT IN (FROM statuses)
