WITH changed AS (
    SELECT request_id, reservation_id, coalesce(r.lab_id, b.lab_id) AS lab,
        if(r.start_time IS NULL, b.start_time, start_time_value) AS opens,
        if(r.end_time IS NULL, b.end_time, end_time_value) AS closes,
        CASE WHEN b.id IS NULL THEN 'not_found'
            WHEN (closes > opens) IS NOT TRUE THEN 'bad_period' END AS fault
    FROM requests r LEFT JOIN booking_rows b ON b.id = r.reservation_id
    WHERE verb = 'update' AND target_table = 'lab_reservations'
)
SELECT request_id, reservation_id,
    coalesce(fault, if(count(b.id) > 0, 'overlap', 'accepted')) AS outcome,
    coalesce(fault, if(bool_or(b.id <> reservation_id), 'overlap', 'accepted'))
        AS outcome_excluding_self
FROM changed c
LEFT JOIN timed_bookings b ON b.lab_id = c.lab AND b.start_time < c.closes AND c.opens < b.end_time
GROUP BY request_id, reservation_id, fault
