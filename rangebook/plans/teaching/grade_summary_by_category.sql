SELECT coalesce(s.level, 'all') AS scenario_level, coalesce(s.type, 'all') AS scenario_type,
    count(*) AS grade_count, count(DISTINCT group_id) AS group_count,
    ((2 * sum(cents) + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(4, 2) AS average_grade,
    list(final_grade ORDER BY final_grade)[(count(*) + 1) // 2] AS median_grade
FROM graded_work w JOIN attack_scenarios s ON s.id = w.attack_scenario_id
WHERE cents IS NOT NULL AND s.level IN (FROM levels) AND s.type IN (FROM categories)
GROUP BY CUBE (s.level, s.type)
HAVING count(*) > 0
