SELECT * FROM booking_rows b
WHERE b.end_time > b.start_time AND EXISTS (
    FROM timed_exercises e JOIN vms v ON v.id = e.vm_id
    WHERE v.lab_id = b.lab_id AND e.start_time < b.end_time AND b.start_time < e.end_time
)
