WITH parents AS (
    SELECT 'instructors' AS parent, id FROM instructors
    UNION ALL SELECT 'student_groups', id FROM student_groups
    UNION ALL SELECT 'students', id FROM students
    UNION ALL SELECT 'attack_scenarios', id FROM attack_scenarios
    UNION ALL SELECT kind, id FROM lab_assets WHERE kind IN ('laboratory', 'vm', 'cve')
    UNION ALL SELECT 'exercises', id FROM exercises
    UNION ALL SELECT 'reports', id FROM reports
),
of_rows(table_name, row_id, column_name, missing_id, parent) AS (
    SELECT 'student_groups', id, 'instructor_id', instructor_id, 'instructors' FROM student_groups
    UNION SELECT 'students', id, 'group_id', group_id, 'student_groups' FROM students
    UNION SELECT 'attack_scenarios', id, 'instructor_id', instructor_id, 'instructors'
        FROM attack_scenarios
    UNION SELECT 'vms', id, 'lab_id', lab_id, 'laboratory' FROM vms
    UNION SELECT 'lab_reservations', id, 'lab_id', lab_id, 'laboratory' FROM lab_reservations
    UNION SELECT 'lab_reservations', id, 'instructor_id', instructor_id, 'instructors'
        FROM lab_reservations
    UNION SELECT 'exercises', id, 'group_id', group_id, 'student_groups' FROM exercises
    UNION SELECT 'exercises', id, 'attack_scenario_id', attack_scenario_id, 'attack_scenarios'
        FROM exercises
    UNION SELECT 'exercises', id, 'vm_id', vm_id, 'vm' FROM exercises
    UNION SELECT 'reports', id, 'exercise_id', exercise_id, 'exercises' FROM reports
    UNION SELECT 'reports', id, 'submitted_by', submitted_by, 'students' FROM reports
    UNION SELECT 'grades', id, 'exercise_id', exercise_id, 'exercises' FROM grades
    UNION SELECT 'grades', id, 'report_id', report_id, 'reports' FROM grades
    UNION SELECT 'bonus_grades', id, 'student_id', student_id, 'students' FROM bonus_grades
    UNION SELECT 'bonus_grades', id, 'exercise_id', exercise_id, 'exercises' FROM bonus_grades
),
pointers AS (
    SELECT table_name, row_id, NULL::BIGINT AS asset_id, column_name, missing_id, parent
    FROM of_rows
    UNION
    SELECT 'attack_scenario_' || kind || 's', id_attack_scenario, id_asset,
        unnest(['id_attack_scenario', 'id_asset']), unnest([id_attack_scenario, id_asset]),
        unnest(['attack_scenarios', kind])
    FROM scenario_links WHERE kind IN ('vm', 'cve')
)
SELECT * EXCLUDE (parent) FROM pointers c
WHERE missing_id IS NOT NULL
    AND NOT EXISTS (FROM parents p WHERE p.parent = c.parent AND p.id = c.missing_id)
