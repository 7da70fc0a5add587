SELECT id, 'level' AS column_name, level AS bad_value
FROM attack_scenarios WHERE level NOT IN (FROM levels)
UNION ALL
SELECT id, 'type', type FROM attack_scenarios WHERE type NOT IN (FROM categories)
