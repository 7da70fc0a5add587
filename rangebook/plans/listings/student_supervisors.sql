SELECT s.id AS student_id, s.group_id, g.instructor_id,
    i.first_name || ' ' || i.last_name AS instructor_full_name
FROM students s
JOIN student_groups g ON g.id = s.group_id
JOIN instructors i ON i.id = g.instructor_id
