SELECT g.id AS group_id, count(s.id) AS students
FROM student_groups g LEFT JOIN students s ON s.group_id = g.id GROUP BY 1
