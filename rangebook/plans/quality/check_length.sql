WITH given(table_name, row_id, column_name, word, n) AS (
    SELECT 'instructors', id, 'first_name', first_name, 32 FROM instructors
    UNION ALL SELECT 'instructors', id, 'last_name', last_name, 32 FROM instructors
    UNION ALL SELECT 'students', id, 'first_name', first_name, 32 FROM students
    UNION ALL SELECT 'students', id, 'last_name', last_name, 32 FROM students
    UNION ALL SELECT 'laboratories', id, 'reference', reference, 32 FROM laboratories
    UNION ALL SELECT 'cves', id, 'reference', reference, 32 FROM cves
    UNION ALL SELECT 'cves', id, 'name', name, 32 FROM cves
    UNION ALL SELECT 'vms', id, 'ip', ip, 45 FROM vms
)
SELECT table_name, row_id, column_name, length(word) AS chars,
    if(trim(word[n + 1:], ' ') = '', 'cut', 'too_long') AS outcome
FROM given WHERE length(word) > n
