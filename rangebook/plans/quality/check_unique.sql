WITH given AS (
    SELECT 'laboratories' AS table_name, id, 'reference' AS column_name, reference AS word, 32 AS n
    FROM laboratories
    UNION ALL SELECT 'vms', id, 'ip', ip, 45 FROM vms
    UNION ALL SELECT 'cves', id, 'reference', reference, 32 FROM cves
    UNION ALL SELECT 'cves', id, 'name', name, 32 FROM cves
),
cut AS (SELECT *, if(trim(word[n + 1:], ' ') = '', word[:n], word) AS stored FROM given)
SELECT table_name, id AS row_id, column_name,
    min(id) OVER (PARTITION BY table_name, column_name, stored) AS first_id
FROM cut WHERE word IS NOT NULL
QUALIFY id > first_id
