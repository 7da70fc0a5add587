WITH given(table_name, row_id, asset_id, is_long, is_missing, is_bad, parent, parent_id) AS (
    SELECT 'instructors', id, NULL::BIGINT,
        greatest(length(rtrim(first_name, ' ')), length(rtrim(last_name, ' '))) > 32,
        first_name || last_name IS NULL, false, NULL, NULL::BIGINT
    FROM instructors
    UNION SELECT 'laboratories', id, NULL, length(rtrim(reference, ' ')) > 32, reference IS NULL,
        false, NULL, NULL
    FROM laboratories
    UNION SELECT 'cves', id, NULL,
        greatest(length(rtrim(reference, ' ')), length(rtrim(name, ' '))) > 32,
        reference || name IS NULL, false, NULL, NULL
    FROM cves
    UNION SELECT 'student_groups', id, NULL, false, false, false, 'instructors', instructor_id
    FROM student_groups
    UNION SELECT 'attack_scenarios', id, NULL, false,
        level || type || description || needed_time || instructor_id IS NULL,
        level NOT IN (FROM levels) OR type NOT IN (FROM categories) OR budget_seconds IS NULL,
        'instructors', instructor_id
    FROM attack_scenarios JOIN budgets USING (id)
    UNION SELECT 'vms', id, NULL, length(rtrim(ip, ' ')) > 45, ip IS NULL, false, 'laboratories',
        lab_id
    FROM vms
    UNION SELECT 'attack_scenario_' || kind || 's', id_attack_scenario, id_asset, false,
        id_attack_scenario IS NULL OR id_asset IS NULL, false, 'attack_scenarios',
        id_attack_scenario
    FROM scenario_links WHERE kind IN ('vm', 'cve')
),
issued AS (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY id) AS number
    FROM (
        SELECT 'instructors' AS name, id FROM good_instructors
        UNION SELECT 'laboratories', id FROM good_labs
        UNION SELECT 'cves', id FROM good_cves
        UNION SELECT 'student_groups', id FROM good_groups
        UNION SELECT 'attack_scenarios', id FROM good_scenarios
        UNION SELECT 'vms', id FROM good_vms
    )
)
SELECT table_name, row_id, asset_id,
    CASE
        WHEN is_long THEN 'too_long'
        WHEN is_missing THEN 'missing_value'
        WHEN is_bad THEN 'bad_value'
        WHEN parent_id IS DISTINCT FROM p.id OR asset_id IS DISTINCT FROM a.id THEN 'unknown_parent'
        WHEN asset_id IS NULL AND own.id IS NULL THEN 'duplicate'
        ELSE 'accepted'
    END AS outcome,
    own.number AS new_id,
    if(outcome = 'accepted', p.number, NULL) AS new_parent_id,
    if(outcome = 'accepted', a.number, NULL) AS new_asset_id
FROM given
LEFT JOIN issued own ON own.name = table_name AND own.id = row_id
LEFT JOIN issued p ON p.name = parent AND p.id = parent_id
LEFT JOIN issued a ON 'attack_scenario_' || a.name = table_name AND a.id = asset_id
