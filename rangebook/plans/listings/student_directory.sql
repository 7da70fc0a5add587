SELECT id AS student_id, first_name, last_name, group_id FROM students
ORDER BY first_name NULLS LAST, last_name NULLS LAST, id
