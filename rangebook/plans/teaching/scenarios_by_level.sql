SELECT level, count(*) AS total FROM attack_scenarios WHERE level IN (FROM levels)
GROUP BY ALL ORDER BY total DESC
