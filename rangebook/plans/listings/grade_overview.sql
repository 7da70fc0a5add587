SELECT count(*) AS grade_count, min(final_grade) AS lowest_grade,
    ((2 * sum(cents) + count(cents)) // nullif(2 * count(cents), 0) * 0.01)::DECIMAL(4, 2)
        AS average_grade,
    max(final_grade) AS highest_grade
FROM valid_grades
