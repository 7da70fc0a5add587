SELECT s.id AS attack_scenario_id, s.type, c.id AS cve_id, c.reference, c.name
FROM cve_links JOIN attack_scenarios s ON s.id = id_attack_scenario JOIN cves c ON c.id = id_asset
