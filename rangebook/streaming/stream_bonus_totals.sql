SELECT c.student_id, count(a.id) AS accepted, count(*) - count(a.id) AS refused,
    coalesce(sum(a.bonus), 0)::DECIMAL(18, 2) AS total_bonus
FROM bonus_rows c LEFT JOIN awarded_bonuses a ON a.id = c.id
WHERE c.student_id IN (SELECT id FROM students)
GROUP BY 1
