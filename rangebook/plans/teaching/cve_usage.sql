SELECT any_value(c.reference) AS reference, any_value(c.name) AS name, count(*) AS times_used
FROM graded_work w
JOIN cve_links l ON l.id_attack_scenario = w.attack_scenario_id
JOIN cves c ON c.id = l.id_asset
WHERE w.attack_scenario_id IN (SELECT id FROM attack_scenarios)
GROUP BY c.id ORDER BY times_used DESC
