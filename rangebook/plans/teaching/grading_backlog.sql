SELECT g.instructor_id, count(*) AS waiting, count(*) FILTER (status = 'under_review') AS in_review,
    count(*) FILTER (submitted_at + INTERVAL 14 DAY < (SELECT max(submitted_at) FROM reports))
        AS over_14_days,
    first(r.id ORDER BY submitted_at, r.id) AS oldest_report_id,
    min(submitted_at) AS oldest_submitted_at
FROM report_rows r
JOIN exercise_rows e ON e.id = r.exercise_id
JOIN student_groups g ON g.id = e.group_id
WHERE status IN ('submitted', 'under_review') AND submitted_at IS NOT NULL
    AND NOT EXISTS (FROM grades WHERE report_id = r.id)
    AND g.instructor_id IN (SELECT id FROM instructors)
GROUP BY 1
