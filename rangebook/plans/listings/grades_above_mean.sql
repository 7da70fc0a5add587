SELECT id AS grade_id, exercise_id, final_grade FROM finals
QUALIFY cents * count(*) OVER () > sum(cents) OVER ()
