WITH required AS (
    SELECT 'instructors' AS table_name, id,
        MAP {'first_name': first_name IS NULL, 'last_name': last_name IS NULL} AS is_null
    FROM instructors
    UNION ALL SELECT 'laboratories', id, MAP {'reference': reference IS NULL} FROM laboratories
    UNION ALL SELECT 'vms', id, MAP {'ip': ip IS NULL} FROM vms
    UNION ALL
    SELECT 'cves', id, MAP {'reference': reference IS NULL, 'name': name IS NULL} FROM cves
    UNION ALL
    SELECT 'students', id, MAP {'first_name': first_name IS NULL, 'last_name': last_name IS NULL,
        'date_birth': date_birth IS NULL}
    FROM students
    UNION ALL
    SELECT 'attack_scenarios', id, MAP {'level': level IS NULL, 'type': type IS NULL,
        'description': description IS NULL, 'needed_time': needed_time IS NULL,
        'instructor_id': instructor_id IS NULL}
    FROM attack_scenarios
    UNION ALL
    SELECT 'lab_reservations', id,
        MAP {'start_time': start_time IS NULL, 'end_time': end_time IS NULL}
    FROM booking_rows
    UNION ALL
    SELECT 'exercises', id, MAP {'attack_scenario_id': attack_scenario_id IS NULL,
        'start_time': start_time IS NULL, 'end_time': end_time IS NULL}
    FROM exercise_rows
    UNION ALL
    SELECT 'reports', id, MAP {'exercise_id': exercise_id IS NULL,
        'submitted_by': submitted_by IS NULL, 'content': content IS NULL,
        'submitted_at': submitted_at IS NULL, 'status': status IS NULL}
    FROM report_rows
    UNION ALL
    SELECT 'grades', id, MAP {'exercise_id': exercise_id IS NULL,
        'exercise_grade': exercise_grade IS NULL, 'report_id': report_id IS NULL}
    FROM grade_rows
    UNION ALL
    SELECT 'bonus_grades', id, MAP {'student_id': student_id IS NULL,
        'exercise_id': exercise_id IS NULL, 'bonus_grade': bonus_grade IS NULL}
    FROM bonus_rows
)
SELECT table_name, id AS row_id, entry.key AS column_name
FROM (SELECT *, unnest(map_entries(is_null)) AS entry FROM required)
WHERE entry.value
