SELECT w.*, s.group_id AS student_group_id, e.group_id AS exercise_group_id
FROM (
    SELECT 'reports' AS table_name, id AS row_id, submitted_by AS student_id, exercise_id
    FROM report_rows
    UNION ALL SELECT 'bonus_grades', id, student_id, exercise_id FROM bonus_rows
) w
JOIN students s ON s.id = w.student_id
JOIN exercise_rows e ON e.id = w.exercise_id
WHERE s.group_id IS NULL OR e.group_id IS NULL OR s.group_id <> e.group_id
