SELECT i.first_name || ' ' || i.last_name AS instructor_full_name, group_id,
    average_grade AS average_grades, dense_rank() OVER (ORDER BY average_grade DESC) AS rank
FROM leaderboard
JOIN student_groups g ON g.id = group_id
JOIN instructors i ON i.id = g.instructor_id
WHERE group_id IN (
    SELECT group_id FROM graded_work GROUP BY group_id
    HAVING sum(cents) * (SELECT count(*) FROM finals)
        > (SELECT sum(cents) FROM finals) * count(cents)
)
