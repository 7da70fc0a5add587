SELECT r.id AS report_id, submitted_by AS student_id, r.exercise_id, (
    SELECT max(bonus_grade) FROM bonus_grades b
    WHERE b.student_id = r.submitted_by AND b.exercise_id = r.exercise_id
) AS highest_claim
FROM report_rows r
