WITH named AS (
    SELECT instructor_id FROM requests
    WHERE verb = 'delete' AND target_table = 'instructors'
    INTERSECT SELECT id FROM instructors
),
owned AS (
    SELECT e.id AS exercise_id, s.instructor_id
    FROM exercise_rows e JOIN attack_scenarios s ON s.id = e.attack_scenario_id
),
blocked AS (
    SELECT DISTINCT o.instructor_id
    FROM owned o
    JOIN report_rows r USING (exercise_id)
    JOIN grade_rows g ON g.report_id = r.id
    LEFT JOIN owned graded ON graded.exercise_id = g.exercise_id
    WHERE o.instructor_id IN (FROM named) AND graded.instructor_id IS DISTINCT FROM o.instructor_id
),
gone AS (FROM named EXCEPT FROM blocked),
gone_scenarios AS (SELECT id FROM attack_scenarios WHERE instructor_id IN (FROM gone)),
gone_exercises AS (SELECT exercise_id FROM owned WHERE instructor_id IN (FROM gone)),
affected(table_name, row_id, effect) AS (
    SELECT 'instructors', instructor_id, 'blocked' FROM blocked
    UNION SELECT 'instructors', instructor_id, 'deleted' FROM gone
    UNION SELECT 'student_groups', id, 'cleared' FROM student_groups JOIN gone USING (instructor_id)
    UNION SELECT 'lab_reservations', id, 'deleted' FROM booking_rows JOIN gone USING (instructor_id)
    UNION SELECT 'attack_scenarios', id, 'deleted' FROM gone_scenarios
    UNION SELECT 'exercises', exercise_id, 'deleted' FROM gone_exercises
    UNION SELECT 'reports', id, 'deleted' FROM reports JOIN gone_exercises USING (exercise_id)
    UNION SELECT 'grades', id, 'deleted' FROM grades JOIN gone_exercises USING (exercise_id)
    UNION SELECT 'bonus_grades', id, 'deleted'
        FROM bonus_grades JOIN gone_exercises USING (exercise_id)
)
SELECT table_name, row_id, NULL::BIGINT AS asset_id, effect FROM affected
UNION
SELECT 'attack_scenario_' || kind || 's', id_attack_scenario, id_asset, 'deleted'
FROM scenario_links WHERE kind IN ('vm', 'cve') AND id_attack_scenario IN (FROM gone_scenarios)
