WITH RECURSIVE
-- Every row that can be a parent: whether it is stored, and whether its unique values are in order.
offered(parent_table, parent_id, is_stored, is_fit) AS (
    SELECT 'instructors', id, id IN (FROM good_instructors), false FROM instructors
    UNION ALL SELECT 'laboratories', id, id IN (FROM good_labs),
        length(rtrim(reference, ' ')) <= 32 FROM laboratories
    UNION ALL SELECT 'cves', id, id IN (FROM good_cves), id IN (SELECT id FROM fit_cves) FROM cves
    UNION ALL SELECT 'student_groups', id, id IN (FROM good_groups), false FROM student_groups
    UNION ALL SELECT 'attack_scenarios', id, id IN (FROM good_scenarios), false
        FROM attack_scenarios
    UNION ALL SELECT 'vms', id, id IN (FROM good_vms), length(rtrim(ip, ' ')) <= 45 FROM vms
    UNION ALL SELECT 'students', id, id IN (FROM good_students), false FROM students
    UNION ALL SELECT 'exercises', id, id IN (FROM good_exercises), false FROM exercise_rows
    UNION ALL SELECT 'reports', id, id IN (SELECT id FROM good_reports), false FROM report_rows
),
lost AS (
    FROM pointers ANTI JOIN (FROM offered WHERE is_stored) USING (parent_table, parent_id)
),
depends AS (
    SELECT *, true AS is_direct FROM lost
    UNION
    SELECT d.table_name, d.row_id, d.asset_id, up.parent_table, up.parent_id, false
    FROM depends d JOIN lost up ON up.table_name = d.parent_table AND up.row_id = d.parent_id
),
on_roots AS (
    SELECT d.table_name, d.row_id, d.asset_id, d.parent_table, d.parent_id,
        bool_or(is_direct) AS is_direct
    FROM depends d ANTI JOIN lost up ON up.table_name = d.parent_table AND up.row_id = d.parent_id
    GROUP BY ALL
)
SELECT parent_table AS table_name, parent_id AS row_id,
    CASE WHEN is_stored IS NULL THEN 'missing' WHEN is_fit THEN 'duplicate' ELSE 'invalid' END
        AS cause,
    count(*) FILTER (is_direct) AS direct_rows, count(*) AS dependent_rows,
    count(*) FILTER (d.table_name = 'grades') AS dependent_grades,
    count(*) FILTER (roots = 1) AS sole_rows
FROM (SELECT *, count(*) OVER (PARTITION BY table_name, row_id, asset_id) AS roots FROM on_roots) d
LEFT JOIN offered USING (parent_table, parent_id)
GROUP BY parent_table, parent_id, is_stored, is_fit
