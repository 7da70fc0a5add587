WITH periods AS (
    SELECT lab_id, start_time, end_time, 1 AS books, 0 AS uses FROM timed_bookings
    UNION ALL
    SELECT lab_id, start_time, end_time, 0, 1 FROM timed_exercises JOIN vms ON vms.id = vm_id
),
changes AS (
    SELECT lab_id, start_time AS instant, books, uses FROM periods
    UNION ALL SELECT lab_id, end_time, -books, -uses FROM periods
    UNION ALL
    SELECT lab_id, unnest(range(date_trunc('month', start_time), end_time, INTERVAL 1 MONTH)), 0, 0
    FROM periods
),
pieces AS (
    SELECT lab_id, date_trunc('month', instant)::DATE AS month_start,
        sum(sum(books)) OVER lab > 0 AS booked, sum(sum(uses)) OVER lab > 0 AS used,
        epoch_us(lead(instant) OVER lab) - epoch_us(instant) AS micros
    FROM changes GROUP BY lab_id, instant
    WINDOW lab AS (PARTITION BY lab_id ORDER BY instant)
)
SELECT lab_id, month_start,
    (sum(if(booked, micros, 0)) // 1000000)::BIGINT AS booked_seconds,
    (sum(if(used, micros, 0)) // 1000000)::BIGINT AS used_seconds,
    (sum(if(booked AND NOT used, micros, 0)) // 1000000)::BIGINT AS idle_seconds
FROM pieces WHERE (booked OR used) AND lab_id IN (SELECT id FROM laboratories)
GROUP BY ALL
