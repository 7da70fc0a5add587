WITH literals(request_id, verb, column_name, literal, fallback) AS (
    SELECT request_id, verb, 'exercise_grade', exercise_grade, '0'
    FROM requests WHERE target_table = 'grades'
    UNION ALL SELECT request_id, verb, 'report_grade', report_grade, '0'
    FROM requests WHERE target_table = 'grades'
    UNION ALL SELECT request_id, verb, 'bonus_grade', bonus_grade, '0'
    FROM requests WHERE target_table = 'bonus_grades'
    UNION ALL SELECT request_id, verb, 'status', status, 'submitted'
    FROM requests WHERE target_table = 'reports'
)
SELECT request_id, column_name,
    CASE WHEN literal IS NULL THEN 'default' WHEN literal = 'NULL' THEN 'explicit_null'
        ELSE 'given' END AS origin,
    CASE origin WHEN 'default' THEN fallback WHEN 'given' THEN literal END AS filled_value
FROM literals WHERE verb = 'insert'
