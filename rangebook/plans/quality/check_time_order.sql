SELECT 'exercises' AS table_name, id AS row_id, start_time, end_time
FROM exercise_rows WHERE end_time <= start_time
UNION ALL
SELECT 'lab_reservations', id, start_time, end_time FROM booking_rows WHERE end_time <= start_time
