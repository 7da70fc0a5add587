SELECT any_value(ip) AS ip, count(*) AS scenarios
FROM vm_links JOIN vms ON vms.id = id_asset
WHERE id_attack_scenario IN (SELECT id FROM attack_scenarios)
GROUP BY id_asset ORDER BY scenarios DESC
