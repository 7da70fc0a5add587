SELECT b.*, reference AS room FROM booking_rows b LEFT JOIN laboratories l ON l.id = b.lab_id
