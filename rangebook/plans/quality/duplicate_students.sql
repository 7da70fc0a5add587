SELECT id AS student_id, min(id) OVER person AS first_id, count(*) OVER person AS registrations,
    count(DISTINCT group_id) OVER person AS group_count
FROM students
WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND date_birth IS NOT NULL
WINDOW person AS (
    PARTITION BY lower(trim(first_name, ' ')), lower(trim(last_name, ' ')), date_birth
)
QUALIFY registrations > 1
