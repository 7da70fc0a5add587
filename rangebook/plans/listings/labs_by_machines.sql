SELECT lab_id, reference AS room, count(*) AS machines
FROM vms JOIN laboratories l ON l.id = lab_id GROUP BY ALL ORDER BY machines DESC, lab_id
