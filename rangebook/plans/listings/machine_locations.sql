SELECT v.id AS vm_id, ip, lab_id, reference AS room FROM vms v JOIN laboratories l ON l.id = lab_id
