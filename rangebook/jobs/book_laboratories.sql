WITH RECURSIVE wanted AS (
    SELECT request_id, statement_id, lab_id, start_time_value AS opens, end_time_value AS closes, (
        closes > opens
        AND (lab_id IS NULL OR lab_id IN (SELECT id FROM laboratories))
        AND (instructor_id IS NULL OR instructor_id IN (SELECT id FROM instructors))
    ) IS NOT TRUE AS is_bad
    FROM requests WHERE verb = 'insert' AND target_table = 'lab_reservations'
),
rivals AS (
    SELECT a.statement_id, list(DISTINCT b.statement_id) AS rivals
    FROM wanted a JOIN wanted b USING (lab_id)
    WHERE a.request_id <> b.request_id AND a.opens < b.closes AND b.opens < a.closes
    GROUP BY 1
),
queue AS (
    SELECT statement_id, count(*) AS row_count, bool_or(is_bad) AS is_bad,
        bool_or(EXISTS (
            FROM timed_bookings b
            WHERE b.lab_id = w.lab_id AND b.start_time < w.closes AND w.opens < b.end_time
        )) AS hits_stored,
        row_number() OVER (ORDER BY min(request_id)) AS place
    FROM wanted w GROUP BY statement_id
),
walk AS (
    SELECT 0::BIGINT AS place, NULL::VARCHAR AS outcome, []::BIGINT[] AS kept
    UNION ALL
    SELECT place, outcome, if(outcome = 'stored', list_append(kept, statement_id), kept)
    FROM (
        SELECT q.place, statement_id, kept, CASE
            WHEN is_bad THEN 'bad_row'
            WHEN hits_stored OR list_has_any(r.rivals, list_append(kept, statement_id))
                THEN 'overlap'
            ELSE 'stored' END AS outcome
        FROM walk w JOIN queue q ON q.place = w.place + 1 LEFT JOIN rivals r USING (statement_id)
    )
)
SELECT statement_id, row_count, outcome FROM queue JOIN walk USING (place)
