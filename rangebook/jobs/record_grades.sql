WITH appended AS (
    SELECT request_id,
        (SELECT coalesce(max(id), 0) FROM grades) + row_number() OVER (ORDER BY request_id)
            AS new_id,
        exercise_mark::DECIMAL(4, 2) AS exercise_grade, report_mark::DECIMAL(4, 2) AS report_grade,
        final_grade::DECIMAL(4, 2) AS final_grade
    FROM grade_inserts WHERE outcome = 'accepted'
)
FROM (SELECT request_id, outcome FROM grade_inserts) LEFT JOIN appended USING (request_id)
