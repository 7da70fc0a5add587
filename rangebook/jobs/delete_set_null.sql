WITH gone_groups AS (
    SELECT group_id FROM requests WHERE verb = 'delete' AND target_table = 'student_groups'
    INTERSECT SELECT id FROM student_groups
),
gone_vms AS (
    SELECT vm_id FROM requests WHERE verb = 'delete' AND target_table = 'vms'
    INTERSECT SELECT id FROM vms
)
SELECT 'students' AS table_name, id AS row_id, 'group_id' AS column_name, group_id AS old_value
FROM students JOIN gone_groups USING (group_id)
UNION SELECT 'exercises', id, 'group_id', group_id FROM exercises JOIN gone_groups USING (group_id)
UNION SELECT 'exercises', id, 'vm_id', vm_id FROM exercises JOIN gone_vms USING (vm_id)
