SELECT a.id, a.instructor_id, count(*) AS clashes, min(b.id) AS first_clash_id
FROM timed_bookings a JOIN timed_bookings b USING (instructor_id)
WHERE a.lab_id <> b.lab_id AND a.start_time < b.end_time AND b.start_time < a.end_time
GROUP BY ALL
