WITH counts(table_name, input_rows, accepted) AS (
    SELECT 'instructors', count(*), (SELECT count(*) FROM good_instructors) FROM instructors
    UNION ALL SELECT 'laboratories', count(*), (SELECT count(*) FROM good_labs) FROM laboratories
    UNION ALL SELECT 'cves', count(*), (SELECT count(*) FROM good_cves) FROM cves
    UNION ALL SELECT 'student_groups', count(*), (SELECT count(*) FROM good_groups)
        FROM student_groups
    UNION ALL SELECT 'attack_scenarios', count(*), (SELECT count(*) FROM good_scenarios)
        FROM attack_scenarios
    UNION ALL SELECT 'vms', count(*), (SELECT count(*) FROM good_vms) FROM vms
    UNION ALL SELECT 'lab_reservations', count(*), (SELECT count(*) FROM good_bookings)
        FROM lab_reservations
    UNION ALL SELECT 'students', count(*), (SELECT count(*) FROM good_students) FROM students
    UNION ALL SELECT 'attack_scenario_cves', count(*), (SELECT count(*) FROM good_cve_links)
        FROM scenario_links WHERE kind = 'cve'
    UNION ALL SELECT 'attack_scenario_vms', count(*), (SELECT count(*) FROM good_vm_links)
        FROM scenario_links WHERE kind = 'vm'
    UNION ALL SELECT 'exercises', count(*), (SELECT count(*) FROM good_exercises) FROM exercises
    UNION ALL SELECT 'reports', count(*), (SELECT count(*) FROM good_reports) FROM reports
    UNION ALL SELECT 'bonus_grades', count(*), (SELECT count(*) FROM good_bonuses)
        FROM bonus_grades
    UNION ALL SELECT 'grades', count(*), (SELECT count(*) FROM good_grades) FROM grades
)
SELECT *, input_rows - accepted AS rejected FROM counts
