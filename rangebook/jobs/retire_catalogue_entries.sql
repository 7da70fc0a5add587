WITH in_use AS (
    SELECT id FROM attack_scenarios
    INTERSECT SELECT attack_scenario_id FROM exercises WHERE start_time >= DATE '2026-07-01'
),
owned AS (SELECT id AS exercise_id, attack_scenario_id AS scenario FROM exercise_rows),
unused AS (
    SELECT s.id, (
        SELECT count(*)
        FROM owned o
        JOIN report_rows r USING (exercise_id)
        JOIN grade_rows g ON g.report_id = r.id
        LEFT JOIN owned graded ON graded.exercise_id = g.exercise_id
        WHERE o.scenario = s.id AND graded.scenario IS DISTINCT FROM o.scenario
    ) AS blocking_grades
    FROM attack_scenarios s ANTI JOIN in_use USING (id)
),
judged AS (SELECT *, if(blocking_grades = 0, id, NULL) AS gone FROM unused),
links AS (FROM cve_links UNION ALL FROM vm_links),
links_left AS (FROM cve_links ANTI JOIN judged ON gone = id_attack_scenario)
SELECT 'attack_scenarios' AS table_name, j.id AS row_id,
    if(gone IS NULL, 'blocked', 'deleted') AS outcome, blocking_grades,
    (SELECT count(*) FROM links WHERE id_attack_scenario = gone) AS links_removed,
    (SELECT count(*) FROM owned WHERE scenario = gone) AS exercises_removed,
    (SELECT count(*) FROM report_rows NATURAL JOIN owned WHERE scenario = gone) AS reports_removed,
    (SELECT count(*) FROM grade_rows NATURAL JOIN owned WHERE scenario = gone) AS grades_removed,
    (SELECT count(*) FROM bonus_rows NATURAL JOIN owned WHERE scenario = gone) AS bonuses_removed
FROM judged j
UNION ALL
SELECT 'cves', c.id, 'deleted', 0,
    (SELECT count(*) FROM links_left WHERE id_asset = c.id), 0, 0, 0, 0
FROM cves c
ANTI JOIN (FROM cve_links WHERE id_attack_scenario IN (FROM in_use)) ON id_asset = c.id
