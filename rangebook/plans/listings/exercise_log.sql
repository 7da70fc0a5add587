SELECT * FROM exercise_rows
