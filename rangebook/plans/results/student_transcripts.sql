WITH transcripts AS (
    SELECT s.id AS student_id, s.group_id, count(v.student_id) AS scenarios,
        count(*) FILTER (scenario_level = 'advanced') AS advanced_scenarios,
        coalesce(sum(v.total_bonus), 0)::DECIMAL(18, 2) AS total_bonus,
        ((sum(200 * final_scenario_grade)::BIGINT + scenarios) // nullif(2 * scenarios, 0)
            * 0.01)::DECIMAL(4, 2) AS average_result
    FROM students s LEFT JOIN gradebook v ON v.student_id = s.id
    GROUP BY 1, 2
)
SELECT *,
    CASE WHEN scenarios > 0 THEN rank() OVER (ORDER BY average_result DESC NULLS LAST) END
        AS overall_rank,
    CASE WHEN scenarios > 0 THEN
        rank() OVER (PARTITION BY group_id ORDER BY average_result DESC NULLS LAST)
    END AS group_rank
FROM transcripts
