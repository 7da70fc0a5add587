SELECT i.id AS instructor_id,
    (SELECT count(*) FROM student_groups g WHERE g.instructor_id = i.id) AS group_count,
    (SELECT count(*) FROM students JOIN student_groups g ON g.id = group_id
        WHERE g.instructor_id = i.id) AS student_count,
    (SELECT count(*) FROM exercise_rows JOIN student_groups g ON g.id = group_id
        WHERE g.instructor_id = i.id) AS exercise_count,
    (SELECT count(*) FROM attack_scenarios s WHERE s.instructor_id = i.id) AS scenario_count,
    (SELECT count(*) FROM timed_bookings b WHERE b.instructor_id = i.id) AS booking_count,
    (SELECT coalesce(sum(micros), 0) // 1000000 FROM timed_bookings b
        WHERE b.instructor_id = i.id)::BIGINT AS booked_seconds
FROM instructors i
