-- Keys on more than one row and missing values, per table and rule.
WITH fact_attendance_daily AS (
    WITH ev AS (
        SELECT DISTINCT event_id, badge_id, event_time, event_type
        FROM badge_swipes
        WHERE badge_id IS NOT NULL AND event_time IS NOT NULL
    ), paired AS (
        SELECT *,
               lead(event_time) OVER w AS next_time,
               lead(event_type) OVER w AS next_type,
               lead(event_id) OVER w AS next_id
        FROM ev
        WINDOW w AS (PARTITION BY badge_id ORDER BY event_time, event_id)
    )
    , sessions AS (
        SELECT badge_id, event_time AS in_time, next_time AS out_time
        FROM paired WHERE event_type = 'IN' AND next_type = 'OUT'
    ), days AS (
        SELECT CAST(d AS DATE) AS date_id
        FROM generate_series(DATE '2024-09-01', DATE '2025-04-08', INTERVAL 1 DAY) t(d)
    ), pieces AS (
        SELECT s.badge_id, d.date_id,
               greatest(s.in_time, CAST(d.date_id AS TIMESTAMP)) AS ps,
               least(s.out_time, CAST(d.date_id + 1 AS TIMESTAMP)) AS pe
        FROM sessions s JOIN days d
          ON s.in_time < CAST(d.date_id + 1 AS TIMESTAMP)
         AND s.out_time > CAST(d.date_id AS TIMESTAMP)
    )
    SELECT badge_id, date_id,
           sum(epoch_us(pe) - epoch_us(ps)) / 3600000000.0 AS total_hours,
           count(*) AS total_sessions,
           min(ps) AS first_in_time,
           max(pe) AS last_out_time,
           sum(epoch_us(pe) - epoch_us(ps)) / 3600000000.0 / count(*) AS avg_session_hours
    FROM pieces
    WHERE pe > ps
    GROUP BY badge_id, date_id
)
SELECT 'students' AS table_name, 'primary_key_student_id' AS rule, count(*) AS violations
FROM (SELECT 1 FROM students WHERE student_id IS NOT NULL GROUP BY student_id HAVING count(*) > 1)
UNION ALL
SELECT 'students' AS table_name, 'unique_badge_id' AS rule, count(*) AS violations
FROM (SELECT 1 FROM students WHERE badge_id IS NOT NULL GROUP BY badge_id HAVING count(*) > 1)
UNION ALL
SELECT 'students', 'not_null_badge_id', count(*) FROM students WHERE badge_id IS NULL
UNION ALL
SELECT 'teachers' AS table_name, 'primary_key_teacher_id' AS rule, count(*) AS violations
FROM (SELECT 1 FROM teachers WHERE teacher_id IS NOT NULL GROUP BY teacher_id HAVING count(*) > 1)
UNION ALL
SELECT 'teachers' AS table_name, 'unique_badge_id' AS rule, count(*) AS violations
FROM (SELECT 1 FROM teachers WHERE badge_id IS NOT NULL GROUP BY badge_id HAVING count(*) > 1)
UNION ALL
SELECT 'teachers', 'not_null_badge_id', count(*) FROM teachers WHERE badge_id IS NULL
UNION ALL
SELECT 'roster_feed' AS table_name, 'unique_badge_id' AS rule, count(*) AS violations
FROM (SELECT 1 FROM roster_feed WHERE badge_id IS NOT NULL GROUP BY badge_id HAVING count(*) > 1)
UNION ALL
SELECT 'roster_feed', 'not_null_badge_id', count(*) FROM roster_feed WHERE badge_id IS NULL
UNION ALL
SELECT 'fact_attendance_daily' AS table_name, 'primary_key_badge_id_date_id' AS rule, count(*) AS violations
FROM (SELECT 1 FROM fact_attendance_daily WHERE badge_id IS NOT NULL AND date_id IS NOT NULL GROUP BY badge_id, date_id HAVING count(*) > 1)
UNION ALL
SELECT 'fact_attendance_daily', 'not_null_badge_id', count(*) FROM fact_attendance_daily WHERE badge_id IS NULL
UNION ALL
SELECT 'fact_attendance_daily', 'not_null_date_id', count(*) FROM fact_attendance_daily WHERE date_id IS NULL
