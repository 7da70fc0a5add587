SELECT * FROM gradebook ORDER BY first_name NULLS LAST, last_name NULLS LAST
