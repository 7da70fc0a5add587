WITH RECURSIVE feed AS (
    SELECT bonus_id AS id, bonus_grade IS NULL AS is_blank, bonus_grade_value,
        row_number() OVER (PARTITION BY bonus_id ORDER BY request_id) AS place
    FROM requests WHERE verb = 'update' AND target_table = 'bonus_grades'
),
walk AS (
    SELECT id, bonus, 0::BIGINT AS applied, 0::BIGINT AS place FROM awarded_bonuses
    UNION ALL
    SELECT id, if(fits, claimed + 1, bonus)::DECIMAL(4, 2), applied + if(fits, 1, 0), place
    FROM (
        SELECT w.id, bonus, applied, f.place, if(is_blank, bonus, bonus_grade_value) AS claimed,
            claimed BETWEEN -6 AND 4 AS fits
        FROM walk w JOIN feed f ON f.id = w.id AND f.place = w.place + 1
    )
)
SELECT id, bonus AS stored_bonus, applied, place - applied AS rejected
FROM walk QUALIFY place = max(place) OVER (PARTITION BY id)
