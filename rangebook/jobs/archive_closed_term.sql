WITH RECURSIVE
loaded_exercises AS (FROM exercise_rows SEMI JOIN good_exercises USING (id)),
citations AS (
    SELECT g.exercise_id AS a, r.exercise_id AS b
    FROM good_grades g JOIN good_reports r ON r.id = g.report_id
),
ties AS (SELECT a, b FROM citations UNION SELECT b, a FROM citations),
staying(id) AS (
    SELECT id FROM loaded_exercises WHERE end_time > TIMESTAMP '2026-02-01'
    UNION SELECT b FROM staying JOIN ties ON a = id
),
closed AS (SELECT id FROM loaded_exercises ANTI JOIN staying USING (id)),
moved(table_name, row_id) AS (
    SELECT 'exercises', id FROM closed
    UNION ALL SELECT 'reports', id FROM good_reports WHERE exercise_id IN (FROM closed)
    UNION ALL SELECT 'grades', id FROM good_grades WHERE exercise_id IN (FROM closed)
    UNION ALL SELECT 'bonus_grades', id FROM good_bonuses WHERE exercise_id IN (FROM closed)
    UNION ALL SELECT 'lab_reservations', id FROM good_bookings
        WHERE end_time <= TIMESTAMP '2026-02-01'
),
brings(table_name, row_id, asset_id, next_table, next_id, next_asset) AS (
    SELECT *, NULL::BIGINT FROM pointers
    UNION ALL SELECT 'attack_scenarios', id_attack_scenario, NULL, 'attack_scenario_cves', *
        FROM good_cve_links
    UNION ALL SELECT 'attack_scenarios', id_attack_scenario, NULL, 'attack_scenario_vms', *
        FROM good_vm_links
),
archived(table_name, row_id, asset_id) AS (
    SELECT *, NULL::BIGINT FROM moved
    UNION
    SELECT next_table, next_id, next_asset
    FROM archived a JOIN brings b USING (table_name, row_id)
    WHERE a.asset_id IS NOT DISTINCT FROM b.asset_id
)
SELECT a.*, if(m.row_id IS NULL, 'copied', 'moved') AS action
FROM archived a LEFT JOIN moved m ON m.table_name = a.table_name AND m.row_id = a.row_id
