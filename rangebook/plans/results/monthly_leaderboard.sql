WITH dated AS (
    SELECT group_id, date_trunc('month', start_time)::DATE AS month_start, cents
    FROM graded_work
    WHERE cents IS NOT NULL AND start_time IS NOT NULL
        AND group_id IN (SELECT id FROM student_groups)
),
means AS (
    SELECT m.month_start, group_id, count(*) AS grade_count,
        ((2 * sum(cents) + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(4, 2) AS average_grade
    FROM (SELECT DISTINCT month_start FROM dated) m JOIN dated d ON d.month_start <= m.month_start
    GROUP BY ALL
),
ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY month_start ORDER BY average_grade DESC) AS rank
    FROM means
)
SELECT *, lag(rank) OVER (PARTITION BY group_id ORDER BY month_start) - rank AS rank_gain
FROM ranked
