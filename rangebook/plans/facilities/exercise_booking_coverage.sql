SELECT e.id AS exercise_id, v.lab_id,
    ['own', 'other', 'partial', 'none'][min(CASE
        WHEN b.id IS NULL THEN 4
        WHEN b.start_time > e.start_time OR b.end_time < e.end_time THEN 3
        WHEN b.instructor_id = g.instructor_id THEN 1
        ELSE 2
    END)] AS coverage
FROM timed_exercises e
JOIN vms v ON v.id = e.vm_id AND v.lab_id IS NOT NULL
LEFT JOIN student_groups g ON g.id = e.group_id
LEFT JOIN timed_bookings b
    ON b.lab_id = v.lab_id AND b.start_time < e.end_time AND e.start_time < b.end_time
GROUP BY 1, 2
