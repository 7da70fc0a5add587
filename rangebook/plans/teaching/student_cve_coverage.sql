WITH practised AS (
    SELECT e.group_id, count(DISTINCT id_asset) AS cves_practised,
        count(DISTINCT id_asset) FILTER (e.id IN (SELECT exercise_id FROM valid_grades))
            AS cves_graded
    FROM exercise_rows e JOIN cve_links l ON l.id_attack_scenario = e.attack_scenario_id
    WHERE e.group_id IN (SELECT id FROM student_groups) AND id_asset IN (SELECT id FROM cves)
        AND e.attack_scenario_id IN (SELECT id FROM attack_scenarios)
    GROUP BY 1
)
SELECT id AS student_id, coalesce(cves_practised, 0) AS cves_practised,
    coalesce(cves_graded, 0) AS cves_graded
FROM students LEFT JOIN practised USING (group_id)
