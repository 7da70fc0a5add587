SELECT id AS exercise_id, micros // 1000000 AS seconds FROM timed_exercises
ORDER BY 2 DESC, 1 LIMIT 20
