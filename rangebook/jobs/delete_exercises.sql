WITH named AS (
    SELECT e.id, (
        SELECT count(*) FROM grade_rows g JOIN report_rows r ON r.id = g.report_id
        WHERE r.exercise_id = e.id AND g.exercise_id IS DISTINCT FROM r.exercise_id
    ) AS blocking_grades
    FROM exercise_rows e
    WHERE e.id IN (
        SELECT exercise_id FROM requests WHERE verb = 'delete' AND target_table = 'exercises'
    )
)
SELECT n.id AS exercise_id, if(blocking_grades > 0, 'blocked', 'deleted') AS outcome,
    blocking_grades,
    (SELECT count(*) FROM report_rows c WHERE c.exercise_id = n.id AND blocking_grades = 0)
        AS reports_removed,
    (SELECT count(*) FROM grade_rows c WHERE c.exercise_id = n.id AND blocking_grades = 0)
        AS grades_removed,
    (SELECT count(*) FROM bonus_rows c WHERE c.exercise_id = n.id AND blocking_grades = 0)
        AS bonuses_removed
FROM named n
