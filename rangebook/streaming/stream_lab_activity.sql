SELECT lab_id, start_time::DATE - back::INTEGER AS window_start, count(*) AS exercise_count,
    count(DISTINCT group_id) AS group_count
FROM (SELECT *, unnest(range(7)) AS back FROM timed_exercises) e JOIN vms v ON v.id = e.vm_id
WHERE lab_id IS NOT NULL
GROUP BY 1, 2
