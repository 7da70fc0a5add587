SELECT id AS student_id, first_name, last_name FROM students ORDER BY date_birth NULLS LAST, id
