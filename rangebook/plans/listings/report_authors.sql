SELECT id AS student_id, first_name, last_name FROM students
WHERE id IN (SELECT submitted_by FROM reports)
