WITH weighted AS (
    SELECT exercise_weight, group_id,
        round(exercise_weight * exercise_grade + (100 - exercise_weight) * report_grade)::BIGINT
            AS cents
    FROM (SELECT *, unnest([50, 60, 70]) AS exercise_weight FROM graded_work)
    WHERE report_grade IS NOT NULL AND group_id IN (SELECT id FROM student_groups)
),
means AS (
    SELECT exercise_weight, group_id,
        ((2 * sum(cents) + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(4, 2) AS average_grade
    FROM weighted GROUP BY ALL
),
ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY exercise_weight ORDER BY average_grade DESC) AS rank
    FROM means
)
SELECT r.*, standard.rank - r.rank AS rank_gain
FROM ranked r JOIN ranked standard USING (group_id)
WHERE standard.exercise_weight = 60
