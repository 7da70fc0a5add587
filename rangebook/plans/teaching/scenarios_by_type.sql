SELECT type, count(*) AS total FROM attack_scenarios WHERE type IN (FROM categories) GROUP BY ALL
