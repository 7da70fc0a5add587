SELECT lab_id, ((sum(micros) + 18000000) // 36000000 * 0.01)::DECIMAL(18, 2) AS hours
FROM timed_bookings WHERE lab_id IS NOT NULL GROUP BY 1
