WITH wanted AS (
    SELECT request_id, statement_id, lab_id, start_time_value AS opens, end_time_value AS closes
    FROM requests
    WHERE verb = 'insert' AND target_table = 'lab_reservations'
        AND end_time_value > start_time_value
),
flagged AS (
    SELECT request_id, statement_id, lab_id,
        EXISTS (
            FROM timed_bookings b
            WHERE b.lab_id = w.lab_id AND b.start_time < w.closes AND w.opens < b.end_time
        ) AS hits_stored,
        EXISTS (
            FROM wanted o
            WHERE o.statement_id = w.statement_id AND o.request_id < w.request_id
                AND o.lab_id = w.lab_id AND o.opens < w.closes AND w.opens < o.closes
        ) AS hits_batch
    FROM wanted w
)
SELECT *, bool_or(hits_stored OR hits_batch) OVER (PARTITION BY statement_id) AS statement_fails
FROM flagged
