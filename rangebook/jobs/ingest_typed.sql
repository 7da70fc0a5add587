SELECT request_id, date_birth_value AS date_birth, start_time_value AS start_time,
    end_time_value AS end_time, submitted_at_value AS submitted_at,
    exercise_grade_value AS exercise_grade, report_grade_value AS report_grade,
    bonus_grade_value AS bonus_grade, unreadable
FROM requests WHERE verb IN ('insert', 'update')
