WITH RECURSIVE ties AS (
    SELECT a.id, b.id AS other FROM timed_bookings a JOIN timed_bookings b USING (lab_id)
    WHERE a.start_time < b.end_time AND b.start_time < a.end_time
    UNION
    SELECT a.id, b.id FROM timed_bookings a JOIN timed_bookings b USING (instructor_id)
    WHERE a.start_time < b.end_time AND b.start_time < a.end_time
),
reached AS (
    SELECT id, id AS origin FROM timed_bookings WHERE id NOT IN (SELECT id FROM ties WHERE other < id)
    UNION SELECT other, origin FROM reached JOIN ties USING (id) WHERE other > origin
)
SELECT id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY id
