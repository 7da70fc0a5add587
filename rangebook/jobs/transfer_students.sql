WITH effort AS (
    SELECT r.submitted_by AS student_id, e.group_id, count(*) AS reports
    FROM report_rows r JOIN exercise_rows e ON e.id = r.exercise_id
    WHERE e.group_id IN (SELECT id FROM student_groups)
    GROUP BY 1, 2
),
moves AS (
    SELECT s.id AS student_id, s.group_id AS old_group_id, best.group_id AS new_group_id
    FROM students s
    JOIN effort best ON best.student_id = s.id
    LEFT JOIN effort own ON own.student_id = s.id AND own.group_id = s.group_id
    WHERE best.reports > coalesce(own.reports, 0)
    QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY best.reports DESC, best.group_id) = 1
),
results AS (
    SELECT m.student_id, m.group_id, least(2000, greatest(0, coalesce(
        (2 * sum(cents) + count(cents)) // nullif(2 * count(cents), 0)
            + coalesce(sum(bonus) * 100, 0)::BIGINT, 0
    ))) AS points
    FROM (SELECT student_id, unnest([old_group_id, new_group_id]) AS group_id FROM moves) m
    JOIN graded_work w USING (group_id)
    JOIN attack_scenarios s ON s.id = w.attack_scenario_id
    LEFT JOIN awarded_bonuses b ON (b.student_id = m.student_id AND b.exercise_id = w.exercise_id)
    WHERE m.group_id IN (SELECT id FROM student_groups)
    GROUP BY 1, 2, s.id
),
figures AS (
    SELECT student_id, group_id, count(*) AS scenarios,
        ((2 * sum(points) + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(4, 2) AS average
    FROM results GROUP BY 1, 2
)
SELECT m.*, coalesce(o.scenarios, 0) AS old_scenarios, coalesce(n.scenarios, 0) AS new_scenarios,
    o.average AS old_average, n.average AS new_average
FROM moves m
LEFT JOIN figures o ON o.student_id = m.student_id AND o.group_id = old_group_id
LEFT JOIN figures n ON n.student_id = m.student_id AND n.group_id = new_group_id
