WITH cited AS (
    SELECT r.id, r.status, count(g.id) AS total,
        count(*) FILTER (g.exercise_id <> r.exercise_id) AS astray
    FROM report_rows r LEFT JOIN grade_rows g ON g.report_id = r.id
    GROUP BY 1, 2
)
SELECT id AS report_id, 'other_exercise' AS problem, astray AS grade_count
FROM cited WHERE astray > 0
UNION ALL
SELECT id, 'status_behind', total
FROM cited WHERE total > 0 AND status IN ('submitted', 'under_review')
UNION ALL
SELECT id, 'no_grade', total FROM cited WHERE total = 0 AND status = 'graded'
