WITH
declared AS (
    SELECT table_name, unnest(string_split(names, ' ')) AS column_name
    FROM (VALUES
        ('instructors', 'id first_name last_name date_birth'),
        ('laboratories', 'id reference'),
        ('cves', 'id reference name'),
        ('student_groups', 'id instructor_id'),
        ('attack_scenarios', 'id level type description needed_time instructor_id'),
        ('vms', 'id ip lab_id'),
        ('lab_reservations', 'id lab_id instructor_id start_time end_time'),
        ('students', 'id first_name last_name date_birth group_id'),
        ('attack_scenario_cves', 'id_attack_scenario id_asset'),
        ('attack_scenario_vms', 'id_attack_scenario id_asset'),
        ('exercises', 'id group_id attack_scenario_id vm_id start_time end_time'),
        ('reports', 'id exercise_id submitted_by content submitted_at status'),
        ('bonus_grades', 'id student_id exercise_id bonus_grade'),
        ('grades', 'id exercise_id exercise_grade report_id report_grade final_grade')
    ) AS model(table_name, names)
),
kept AS (
    SELECT 'instructors' AS held_in, * FROM instructors SEMI JOIN good_instructors USING (id)
    UNION ALL BY NAME SELECT 'laboratories' AS held_in, *
        FROM laboratories SEMI JOIN good_labs USING (id)
    UNION ALL BY NAME SELECT 'cves' AS held_in, * FROM cves SEMI JOIN good_cves USING (id)
    UNION ALL BY NAME SELECT 'student_groups' AS held_in, *
        FROM student_groups SEMI JOIN good_groups USING (id)
    UNION ALL BY NAME SELECT 'attack_scenarios' AS held_in,
            * REPLACE (budget_seconds AS needed_time)
        FROM attack_scenarios JOIN budgets USING (id) SEMI JOIN good_scenarios USING (id)
    UNION ALL BY NAME SELECT 'vms' AS held_in, * FROM vms SEMI JOIN good_vms USING (id)
    UNION ALL BY NAME SELECT 'lab_reservations' AS held_in, * FROM good_bookings
    UNION ALL BY NAME SELECT 'students' AS held_in, *
        FROM students SEMI JOIN good_students USING (id)
    UNION ALL BY NAME SELECT 'attack_scenario_cves' AS held_in, * FROM good_cve_links
    UNION ALL BY NAME SELECT 'attack_scenario_vms' AS held_in, * FROM good_vm_links
    UNION ALL BY NAME SELECT 'exercises' AS held_in, *
        FROM exercise_rows SEMI JOIN good_exercises USING (id)
    UNION ALL BY NAME SELECT 'reports' AS held_in, * FROM good_reports
    UNION ALL BY NAME SELECT 'bonus_grades' AS held_in, *, bonus AS bonus_grade FROM good_bonuses
    UNION ALL BY NAME SELECT 'grades' AS held_in, * FROM good_grades
),
cells AS (
    FROM (
        SELECT COLUMNS(*)::VARCHAR
        FROM (
            SELECT * REPLACE (first_name[:32] AS first_name, last_name[:32] AS last_name,
                reference[:32] AS reference, name[:32] AS name, ip[:45] AS ip)
            FROM kept
        )
    ) UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE (held_in))))
)
SELECT table_name, column_name, count(field) AS row_count,
    count(field) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
    coalesce(sum(CASE
        WHEN regexp_full_match(field, 'id|id_.*|.*_id|submitted_by|needed_time') THEN cell::BIGINT
        WHEN field LIKE '%grade' THEN (cell::DECIMAL(4, 2) * 100)::BIGINT
        WHEN field = 'date_birth' THEN cell::DATE - DATE '1970-01-01'
        WHEN field IN ('start_time', 'end_time', 'submitted_at') THEN epoch_us(cell::TIMESTAMP)
        ELSE length(cell)
    END), 0)::DECIMAL(38, 0) AS control_total
FROM declared LEFT JOIN cells ON held_in = table_name AND field = column_name
GROUP BY ALL
