SELECT e.id AS exercise_id, m.id AS student_id,
    (SELECT coalesce(max(id), 0) FROM bonus_grades) + row_number() OVER (ORDER BY e.id, m.id)
        AS new_id,
    1::DECIMAL(4, 2) AS stored_bonus
FROM early_exercises e JOIN members m USING (group_id)
WHERE NOT EXISTS (FROM bonus_grades b WHERE b.student_id = m.id AND b.exercise_id = e.id)
