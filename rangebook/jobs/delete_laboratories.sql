SELECT l.id AS lab_id,
    (SELECT count(*) FROM booking_rows b WHERE b.lab_id = l.id) AS bookings_removed,
    (SELECT count(*) FROM vms v WHERE v.lab_id = l.id) AS vms_removed,
    (SELECT count(*) FROM vms v JOIN vm_links ON id_asset = v.id WHERE v.lab_id = l.id)
        AS links_removed,
    (SELECT count(*) FROM vms v JOIN exercise_rows ON vm_id = v.id WHERE v.lab_id = l.id)
        AS exercises_cleared
FROM laboratories l
WHERE l.id IN (SELECT lab_id FROM requests WHERE verb = 'delete' AND target_table = 'laboratories')
