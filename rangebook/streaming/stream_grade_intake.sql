SELECT issued_at::DATE AS issue_day, outcome, count(*) AS requests,
    coalesce(sum(final_grade) FILTER (outcome = 'accepted'), 0)::DECIMAL(18, 2) AS final_sum
FROM grade_inserts GROUP BY 1, 2
