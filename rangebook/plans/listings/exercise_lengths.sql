SELECT id AS exercise_id, micros // 1000000 AS seconds FROM timed_exercises
