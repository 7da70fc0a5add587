WITH RECURSIVE queue AS (
    SELECT *, row_number() OVER (PARTITION BY lab_id ORDER BY id) AS place
    FROM timed_bookings WHERE lab_id IS NOT NULL
),
walk AS (
    SELECT lab_id, place, id, NULL::BIGINT AS blocked_by,
        [{'id': id, 'opens': start_time, 'closes': end_time}] AS kept
    FROM queue WHERE place = 1
    UNION ALL
    SELECT lab_id, place, id, blocker, if(blocker IS NULL, list_append(kept, own), kept)
    FROM (
        SELECT q.*, kept, {'id': q.id, 'opens': start_time, 'closes': end_time} AS own,
            list_min([k.id FOR k IN kept IF k.opens < end_time AND start_time < k.closes])
                AS blocker
        FROM walk w JOIN queue q ON q.lab_id = w.lab_id AND q.place = w.place + 1
    )
)
SELECT id, b.lab_id,
    CASE WHEN (end_time > start_time) IS NOT TRUE THEN 'bad_period'
        WHEN blocked_by IS NOT NULL THEN 'overlap' ELSE 'accepted' END AS outcome,
    blocked_by
FROM booking_rows b LEFT JOIN walk USING (id)
