SELECT id AS grade_id, column_name, if(mark < 0, 0, 20)::DECIMAL(4, 2) AS nearest_mark
FROM (
    SELECT id, unnest(['exercise_grade', 'report_grade']) AS column_name,
        unnest([exercise_grade, report_grade]) AS mark
    FROM grade_rows
)
WHERE mark NOT BETWEEN 0 AND 20
