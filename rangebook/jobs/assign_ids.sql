WITH highest(target_table, id) AS (
    SELECT 'students', max(id) FROM students
    UNION ALL SELECT 'exercises', max(id) FROM exercises
    UNION ALL SELECT 'reports', max(id) FROM reports
    UNION ALL SELECT 'grades', max(id) FROM grades
    UNION ALL SELECT 'bonus_grades', max(id) FROM bonus_grades
    UNION ALL SELECT 'lab_reservations', max(id) FROM lab_reservations
)
SELECT request_id, target_table,
    coalesce(id, 0) + row_number() OVER (PARTITION BY target_table ORDER BY request_id) AS new_id
FROM requests JOIN highest USING (target_table) WHERE verb = 'insert'
