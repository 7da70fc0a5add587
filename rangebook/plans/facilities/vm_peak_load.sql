WITH changes AS (
    SELECT vm_id, unnest([start_time, end_time]) AS instant, unnest([1, -1]) AS step
    FROM timed_exercises WHERE vm_id IN (SELECT id FROM vms)
),
pieces AS (
    SELECT vm_id, instant, count(*) FILTER (step = 1) AS starts, sum(sum(step)) OVER vm AS active,
        epoch_us(lead(instant) OVER vm) - epoch_us(instant) AS micros
    FROM changes GROUP BY vm_id, instant
    WINDOW vm AS (PARTITION BY vm_id ORDER BY instant)
)
SELECT vm_id, sum(starts)::BIGINT AS exercise_count, max(active)::BIGINT AS peak,
    first(instant ORDER BY active DESC, instant) AS peak_at,
    (sum(if(active > 1, micros, 0)) // 1000000)::BIGINT AS shared_seconds
FROM pieces GROUP BY vm_id
