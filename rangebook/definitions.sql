-- Terms that the plain SQL of all queries shares.
WITH RECURSIVE
-- The model tables that need their copies dropped, or splitting from a shared input.
exercise_rows AS (SELECT DISTINCT * FROM exercises),
report_rows AS (SELECT DISTINCT * FROM reports),
grade_rows AS (SELECT DISTINCT * FROM grades),
bonus_rows AS (SELECT DISTINCT * FROM bonus_grades),
booking_rows AS (SELECT DISTINCT * FROM lab_reservations),
laboratories AS (SELECT id, reference FROM lab_assets WHERE kind = 'laboratory'),
vms AS (SELECT id, ip, lab_id FROM lab_assets WHERE kind = 'vm'),
cves AS (SELECT id, reference, name FROM lab_assets WHERE kind = 'cve'),
vm_links AS (SELECT DISTINCT id_attack_scenario, id_asset FROM scenario_links WHERE kind = 'vm'),
cve_links AS (SELECT DISTINCT id_attack_scenario, id_asset FROM scenario_links WHERE kind = 'cve'),
timed_exercises AS (
    SELECT *, epoch_us(end_time) - epoch_us(start_time) AS micros
    FROM exercise_rows WHERE end_time > start_time
),
timed_bookings AS (
    SELECT *, epoch_us(end_time) - epoch_us(start_time) AS micros
    FROM booking_rows WHERE end_time > start_time
),

-- The declared difficulties, categories and report statuses.
levels AS (SELECT unnest(['advanced', 'intermediate', 'beginner'])),
categories AS (
    SELECT unnest(['web', 'network', 'privilege_escalation', 'active_directory', 'password',
                   'crypto', 'forensics'])
),
statuses AS (SELECT unnest(['submitted', 'under_review', 'graded'])),

-- The grading rules.
valid_grades AS (
    SELECT *, round(0.6 * exercise_grade + 0.4 * report_grade, 2)::DECIMAL(4, 2) AS final_grade,
        (final_grade * 100)::BIGINT AS cents
    FROM grade_rows
    WHERE exercise_grade BETWEEN 0 AND 20 AND coalesce(report_grade, 0) BETWEEN 0 AND 20
),
finals AS (SELECT * FROM valid_grades WHERE final_grade IS NOT NULL),
budgets AS (
    SELECT id, CASE WHEN seconds <= 86400 THEN seconds END AS budget_seconds
    FROM (
        SELECT id, string_split(trim(needed_time, ' '), ':') AS parts,
            CASE WHEN regexp_full_match(needed_time, ' *[0-9]{1,2}(:[0-5][0-9]){1,2} *') THEN
                3600 * parts[1]::BIGINT + 60 * parts[2]::BIGINT + coalesce(parts[3]::BIGINT, 0)
            END AS seconds
        FROM attack_scenarios
    )
),
early_exercises AS (
    SELECT e.* FROM timed_exercises e JOIN budgets b ON b.id = e.attack_scenario_id
    WHERE e.micros < b.budget_seconds * 1000000
),
awarded_bonuses AS (
    SELECT id, student_id, exercise_id, (bonus_grade + 1)::DECIMAL(4, 2) AS bonus
    FROM bonus_rows
    WHERE bonus_grade BETWEEN -6 AND 4 AND exercise_id IN (SELECT id FROM early_exercises)
),

-- The rows that a load accepts.
good_instructors AS (
    SELECT id FROM instructors
    WHERE length(rtrim(first_name, ' ')) <= 32 AND length(rtrim(last_name, ' ')) <= 32
),
good_labs AS (
    SELECT min(id) AS id FROM laboratories WHERE length(rtrim(reference, ' ')) <= 32
    GROUP BY reference[:32]
),
fit_cves AS (
    SELECT id, reference[:32] AS code, name[:32] AS title,
        count(*) OVER (PARTITION BY reference[:32]) + count(*) OVER (PARTITION BY name[:32]) > 2
            AS is_contested
    FROM cves WHERE length(rtrim(reference, ' ')) <= 32 AND length(rtrim(name, ' ')) <= 32
),
cves_in_line AS (SELECT *, row_number() OVER (ORDER BY id) AS n FROM fit_cves WHERE is_contested),
cves_served(n, loser, codes, titles) AS (
    SELECT 0::BIGINT, NULL::BIGINT, []::VARCHAR[], []::VARCHAR[]
    UNION ALL
    SELECT n, if(loses, id, NULL), if(loses, codes, list_append(codes, code)),
        if(loses, titles, list_append(titles, title))
    FROM (
        SELECT c.*, codes, titles,
            list_contains(codes, code) OR list_contains(titles, title) AS loses
        FROM cves_served s JOIN cves_in_line c ON c.n = s.n + 1
    )
),
good_cves AS (SELECT id FROM fit_cves ANTI JOIN cves_served ON loser = id),
good_groups AS (
    SELECT id FROM student_groups
    WHERE instructor_id IS NULL OR instructor_id IN (FROM good_instructors)
),
good_scenarios AS (
    SELECT id FROM attack_scenarios JOIN budgets USING (id)
    WHERE level IN (FROM levels) AND type IN (FROM categories) AND description IS NOT NULL
        AND budget_seconds IS NOT NULL AND instructor_id IN (FROM good_instructors)
),
good_vms AS (
    SELECT min(id) AS id FROM vms
    WHERE length(rtrim(ip, ' ')) <= 45 AND (lab_id IS NULL OR lab_id IN (FROM good_labs))
    GROUP BY ip[:45]
),
good_students AS (
    SELECT id FROM students
    WHERE length(rtrim(first_name, ' ')) <= 32 AND length(rtrim(last_name, ' ')) <= 32
        AND date_birth IS NOT NULL AND (group_id IS NULL OR group_id IN (FROM good_groups))
),
good_cve_links AS (
    FROM cve_links
    WHERE id_attack_scenario IN (FROM good_scenarios) AND id_asset IN (FROM good_cves)
),
good_vm_links AS (
    FROM vm_links WHERE id_attack_scenario IN (FROM good_scenarios) AND id_asset IN (FROM good_vms)
),
good_exercises AS (
    SELECT id FROM timed_exercises
    WHERE attack_scenario_id IN (FROM good_scenarios)
        AND (group_id IS NULL OR group_id IN (FROM good_groups))
        AND (vm_id IS NULL OR vm_id IN (FROM good_vms))
),
good_reports AS (
    FROM report_rows
    WHERE exercise_id IN (FROM good_exercises) AND submitted_by IN (FROM good_students)
        AND content IS NOT NULL AND submitted_at IS NOT NULL AND status IN (FROM statuses)
),
good_grades AS (
    FROM valid_grades
    WHERE exercise_id IN (FROM good_exercises) AND report_id IN (SELECT id FROM good_reports)
),
good_bonuses AS (
    FROM awarded_bonuses
    WHERE exercise_id IN (FROM good_exercises) AND student_id IN (FROM good_students)
),
bookable AS (
    SELECT *, row_number() OVER (PARTITION BY lab_id ORDER BY id) AS place
    FROM timed_bookings
    WHERE (lab_id IS NULL OR lab_id IN (FROM good_labs))
        AND (instructor_id IS NULL OR instructor_id IN (FROM good_instructors))
),
walk AS (
    SELECT lab_id, place, id, true AS is_free, [{'opens': start_time, 'closes': end_time}] AS kept
    FROM bookable WHERE place = 1
    UNION ALL
    SELECT lab_id, place, id, is_free, if(is_free, list_append(kept, own), kept)
    FROM (
        SELECT q.*, kept, {'opens': start_time, 'closes': end_time} AS own,
            len([k FOR k IN kept IF k.opens < end_time AND start_time < k.closes]) = 0 AS is_free
        FROM walk w JOIN bookable q ON q.lab_id = w.lab_id AND q.place = w.place + 1
    )
),
good_bookings AS (FROM bookable WHERE id NOT IN (SELECT id FROM walk WHERE NOT is_free)),

-- Every reference from a row, stored or not, to the id of a parent.
pointers(table_name, row_id, asset_id, parent_table, parent_id) AS (
    FROM (
        SELECT 'student_groups', id, NULL::BIGINT, 'instructors', instructor_id AS named
            FROM student_groups
        UNION ALL SELECT 'attack_scenarios', id, NULL, 'instructors', instructor_id
            FROM attack_scenarios
        UNION ALL SELECT 'vms', id, NULL, 'laboratories', lab_id FROM vms
        UNION ALL SELECT 'lab_reservations', id, NULL, unnest(['laboratories', 'instructors']),
            unnest([lab_id, instructor_id]) FROM booking_rows
        UNION ALL SELECT 'students', id, NULL, 'student_groups', group_id FROM students
        UNION ALL SELECT 'attack_scenario_cves', *, unnest(['attack_scenarios', 'cves']),
            unnest([id_attack_scenario, id_asset]) FROM cve_links
        UNION ALL SELECT 'attack_scenario_vms', *, unnest(['attack_scenarios', 'vms']),
            unnest([id_attack_scenario, id_asset]) FROM vm_links
        UNION ALL SELECT 'exercises', id, NULL,
            unnest(['student_groups', 'attack_scenarios', 'vms']),
            unnest([group_id, attack_scenario_id, vm_id]) FROM exercise_rows
        UNION ALL SELECT 'reports', id, NULL, unnest(['exercises', 'students']),
            unnest([exercise_id, submitted_by]) FROM report_rows
        UNION ALL SELECT 'bonus_grades', id, NULL, unnest(['students', 'exercises']),
            unnest([student_id, exercise_id]) FROM bonus_rows
        UNION ALL SELECT 'grades', id, NULL, unnest(['exercises', 'reports']),
            unnest([exercise_id, report_id]) FROM grade_rows
    ) WHERE named IS NOT NULL
),

-- The two views. Means are rounded in whole cents, because DuckDB averages decimals as doubles.
graded_work AS (
    SELECT e.group_id, e.attack_scenario_id, e.start_time, g.*
    FROM valid_grades g JOIN exercise_rows e ON e.id = g.exercise_id
),
members AS (SELECT * FROM students WHERE group_id IN (SELECT id FROM student_groups)),
gradebook AS (
    SELECT w.attack_scenario_id, m.id AS student_id, m.first_name, m.last_name,
        s.type AS scenario_type, s.level AS scenario_level,
        ((2 * sum(cents) + count(cents)) // nullif(2 * count(cents), 0) * 0.01)::DECIMAL(4, 2)
            AS scenario_grade,
        coalesce(sum(bonus), 0)::DECIMAL(18, 2) AS total_bonus,
        least(20, greatest(0, coalesce(scenario_grade + total_bonus, 0)))::DECIMAL(4, 2)
            AS final_scenario_grade
    FROM graded_work w
    JOIN attack_scenarios s ON s.id = w.attack_scenario_id
    JOIN members m USING (group_id)
    LEFT JOIN awarded_bonuses b ON (b.student_id = m.id AND b.exercise_id = w.exercise_id)
    GROUP BY 1, 2, 3, 4, 5, 6
),
leaderboard AS (
    SELECT *, dense_rank() OVER (ORDER BY average_grade DESC NULLS FIRST) AS rank
    FROM (
        SELECT group_id, count(*) AS exercises_completed,
            ((2 * sum(cents) + count(cents)) // nullif(2 * count(cents), 0) * 0.01)::DECIMAL(4, 2)
                AS average_grade
        FROM graded_work WHERE group_id IN (SELECT id FROM student_groups) GROUP BY group_id
    )
),

-- Requests with each literal read into <name>_value, and the list of those that are unreadable.
read_requests AS (
    SELECT *,
        CASE WHEN regexp_full_match(date_birth, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
            AND date_birth NOT LIKE '%0000-%'
        THEN try_cast(trim(date_birth) AS DATE) END AS date_birth_value,
        list_transform([start_time, end_time, submitted_at], lambda t:
            CASE WHEN t NOT LIKE '%0000-%' AND regexp_full_match(
                t, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){1,2} *'
            ) THEN try_cast(trim(t) AS TIMESTAMP) END) AS times,
        list_transform([exercise_grade, report_grade, bonus_grade], lambda n:
            CASE WHEN regexp_full_match(n, ' *[+-]?[0-9]+([.][0-9]+)? *') THEN try_cast(round(
                try_cast(regexp_extract(n, '[+-]?[0-9]+([.][0-9]{1,3})?') AS DECIMAL(18, 3)), 2
            ) AS DECIMAL(4, 2)) END) AS numbers
    FROM (SELECT DISTINCT * FROM write_requests)
),
requests AS (
    SELECT *, times[1] AS start_time_value, times[2] AS end_time_value,
        times[3] AS submitted_at_value, numbers[1] AS exercise_grade_value,
        numbers[2] AS report_grade_value, numbers[3] AS bonus_grade_value,
        concat_ws(',',
            CASE WHEN bonus_grade <> 'NULL' AND numbers[3] IS NULL THEN 'bonus_grade' END,
            CASE WHEN date_birth <> 'NULL' AND date_birth_value IS NULL THEN 'date_birth' END,
            CASE WHEN end_time <> 'NULL' AND times[2] IS NULL THEN 'end_time' END,
            CASE WHEN exercise_grade <> 'NULL' AND numbers[1] IS NULL THEN 'exercise_grade' END,
            CASE WHEN report_grade <> 'NULL' AND numbers[2] IS NULL THEN 'report_grade' END,
            CASE WHEN start_time <> 'NULL' AND times[1] IS NULL THEN 'start_time' END,
            CASE WHEN submitted_at <> 'NULL' AND times[3] IS NULL THEN 'submitted_at' END
        ) AS unreadable
    FROM read_requests
),
grade_inserts AS (
    SELECT request_id, issued_at,
        CASE WHEN exercise_grade IS NULL THEN 0 ELSE exercise_grade_value END AS exercise_mark,
        CASE WHEN report_grade IS NULL THEN 0 ELSE report_grade_value END AS report_mark,
        round(0.6 * exercise_mark + 0.4 * report_mark, 2) AS final_grade,
        CASE
            WHEN regexp_matches(unreadable, 'exercise_grade|report_grade') THEN 'unreadable'
            WHEN exercise_id IS NULL OR report_id IS NULL OR exercise_mark IS NULL
                THEN 'missing_value'
            WHEN exercise_mark NOT BETWEEN 0 AND 20 OR report_mark NOT BETWEEN 0 AND 20
                THEN 'out_of_range'
            WHEN exercise_id NOT IN (SELECT id FROM exercises)
                OR report_id NOT IN (SELECT id FROM reports) THEN 'unknown_parent'
            ELSE 'accepted'
        END AS outcome
    FROM requests WHERE verb = 'insert' AND target_table = 'grades'
),
corrections AS (
    SELECT *,
        (exercise_grade IS NULL OR exercise_grade_value BETWEEN 0 AND 20) IS TRUE
        AND (coalesce(report_grade, 'NULL') = 'NULL' OR report_grade_value BETWEEN 0 AND 20) IS TRUE
            AS is_applied
    FROM requests WHERE verb = 'update' AND target_table = 'grades'
),
corrected_grades AS (
    SELECT g.id, g.exercise_id,
        coalesce(e.exercise_grade_value, g.exercise_grade) AS exercise_mark,
        CASE WHEN r.grade_id IS NULL THEN g.report_grade ELSE r.report_grade_value END
            AS report_mark,
        round(0.6 * exercise_mark + 0.4 * report_mark, 2)::DECIMAL(4, 2) AS corrected_final
    FROM valid_grades g
    LEFT JOIN (
        FROM corrections WHERE is_applied AND exercise_grade IS NOT NULL
        QUALIFY request_id = max(request_id) OVER (PARTITION BY grade_id)
    ) e ON e.grade_id = g.id
    LEFT JOIN (
        FROM corrections WHERE is_applied AND report_grade IS NOT NULL
        QUALIFY request_id = max(request_id) OVER (PARTITION BY grade_id)
    ) r ON r.grade_id = g.id
)
