SELECT * FROM (
    SELECT e.id AS exercise_id, e.group_id,
        (SELECT count(*) FROM report_rows r WHERE r.exercise_id = e.id) AS report_count,
        (SELECT count(*) FROM grade_rows g WHERE g.exercise_id = e.id) AS grade_count
    FROM exercise_rows e
)
WHERE report_count <> 1 OR grade_count <> 1
