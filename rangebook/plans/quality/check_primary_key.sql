WITH ids AS (
    SELECT 'instructors' AS table_name, id FROM instructors
    UNION ALL SELECT 'student_groups', id FROM student_groups
    UNION ALL SELECT 'students', id FROM students
    UNION ALL SELECT 'attack_scenarios', id FROM attack_scenarios
    UNION ALL SELECT 'laboratories', id FROM laboratories
    UNION ALL SELECT 'vms', id FROM vms
    UNION ALL SELECT 'cves', id FROM cves
    UNION ALL SELECT 'exercises', id FROM exercises
    UNION ALL SELECT 'reports', id FROM reports
    UNION ALL SELECT 'grades', id FROM grades
    UNION ALL SELECT 'bonus_grades', id FROM bonus_grades
    UNION ALL SELECT 'lab_reservations', id FROM lab_reservations
),
held AS (
    SELECT table_name, id AS row_id, NULL::BIGINT AS asset_id, id IS NULL AS has_null FROM ids
    UNION ALL
    SELECT 'attack_scenario_' || kind || 's', id_attack_scenario, id_asset,
        id_attack_scenario IS NULL OR id_asset IS NULL
    FROM scenario_links WHERE kind IN ('vm', 'cve')
)
SELECT table_name, row_id, asset_id, if(has_null, 'null_key', 'repeated_key') AS problem,
    count(*) AS occurrences
FROM held GROUP BY 1, 2, 3, has_null HAVING has_null OR count(*) > 1
