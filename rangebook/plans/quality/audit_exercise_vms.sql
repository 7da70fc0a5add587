SELECT e.id AS exercise_id, e.attack_scenario_id, e.vm_id, count(linked.id) AS linked_vms,
    coalesce(bool_or(linked.lab_id = used.lab_id), false) AS same_lab
FROM exercise_rows e
JOIN vms used ON used.id = e.vm_id
LEFT JOIN vm_links l ON l.id_attack_scenario = e.attack_scenario_id
LEFT JOIN vms linked ON linked.id = l.id_asset
WHERE e.attack_scenario_id IN (SELECT id FROM attack_scenarios)
GROUP BY 1, 2, 3
HAVING count(*) FILTER (linked.id = e.vm_id) = 0
