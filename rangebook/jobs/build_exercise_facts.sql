WITH stored_reports AS (
    FROM report_rows
    WHERE exercise_id IN (FROM good_exercises) AND submitted_by IN (FROM good_students)
        AND content IS NOT NULL AND submitted_at IS NOT NULL AND status IN (FROM statuses)
),
stored_grades AS (FROM valid_grades WHERE report_id IN (SELECT id FROM stored_reports))
SELECT e.id AS exercise_id, date_trunc('month', start_time)::DATE AS month_start, e.group_id,
    e.attack_scenario_id, g.instructor_id, v.lab_id, level AS scenario_level, type AS scenario_type,
    (SELECT count(*) FROM good_cve_links WHERE id_attack_scenario = s.id) AS cve_count,
    micros // 1000000 AS length_seconds,
    e.id IN (SELECT id FROM early_exercises) AS early,
    (SELECT count(*) FROM stored_reports r WHERE r.exercise_id = e.id) AS report_count,
    (SELECT count(*) FROM stored_grades m WHERE m.exercise_id = e.id) AS grade_count,
    (SELECT min(submitted_at) FROM stored_reports r WHERE r.exercise_id = e.id) AS first_report_at,
    (
        SELECT (2 * sum(cents) + count(cents)) // nullif(2 * count(cents), 0) * 0.01
        FROM stored_grades m WHERE m.exercise_id = e.id
    )::DECIMAL(4, 2) AS average_grade,
    (
        SELECT coalesce(sum(bonus), 0) FROM awarded_bonuses b
        WHERE b.exercise_id = e.id AND student_id IN (FROM good_students)
    )::DECIMAL(18, 2) AS total_bonus
FROM timed_exercises e
JOIN attack_scenarios s ON s.id = e.attack_scenario_id
LEFT JOIN student_groups g ON g.id = e.group_id
LEFT JOIN vms v ON v.id = e.vm_id
WHERE e.id IN (FROM good_exercises)
