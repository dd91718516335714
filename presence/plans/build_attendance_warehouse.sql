-- The strict fact over both reader logs with the badge's holder and the calendar's parts.
WITH fact AS (
    WITH ev AS (
        SELECT DISTINCT event_id, badge_id, event_time, event_type
        FROM badge_swipes
        WHERE badge_id IS NOT NULL AND event_time IS NOT NULL
          AND (event_type IS NULL OR event_type IN ('IN', 'OUT'))
        UNION
        SELECT DISTINCT event_id, badge_id, CAST(replace(event_time, 'T', ' ') AS TIMESTAMP), event_type
        FROM swipe_exports
        WHERE badge_id IS NOT NULL
          AND regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?')
          AND TRY_CAST(replace(event_time, 'T', ' ') AS TIMESTAMP) IS NOT NULL
          AND (event_type IS NULL OR event_type IN ('IN', 'OUT'))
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
), people AS (
    WITH feed AS (SELECT DISTINCT * FROM roster_feed),
    usable AS (
        SELECT *, lower(role) AS r FROM feed
        WHERE (lower(role) = 'student' AND regexp_full_match(badge_id, 'BADGE[0-9]{6}'))
           OR (lower(role) = 'teacher' AND regexp_full_match(badge_id, 'TEACHER[0-9]{5}'))
    ), earliest AS (
        SELECT * FROM usable
        QUALIFY row_number() OVER (PARTITION BY badge_id ORDER BY received_at, feed_row_id) = 1
    ), known AS (
        SELECT badge_id FROM students UNION SELECT badge_id FROM teachers
    ), new AS (
        SELECT * FROM earliest WHERE badge_id NOT IN (SELECT badge_id FROM known)
    )
    SELECT 'student' AS role, student_id AS person_id, badge_id, name, department, year_or_sem FROM students
    UNION ALL
    SELECT 'teacher', teacher_id, badge_id, name, department, NULL FROM teachers
    UNION ALL
    SELECT 'student', (SELECT coalesce(max(student_id), 0) FROM students)
                      + row_number() OVER (ORDER BY received_at, feed_row_id),
           badge_id, name, department, year_or_sem
    FROM new WHERE r = 'student'
    UNION ALL
    SELECT 'teacher', (SELECT coalesce(max(teacher_id), 0) FROM teachers)
                      + row_number() OVER (ORDER BY received_at, feed_row_id),
           badge_id, name, department, NULL
    FROM new WHERE r = 'teacher'
), holders AS (
    SELECT * FROM people QUALIFY row_number() OVER (PARTITION BY badge_id ORDER BY role, person_id) = 1
)
SELECT f.badge_id, f.date_id, h.role, h.name, h.department, h.year_or_sem,
       year(f.date_id) AS year, month(f.date_id) AS month, dayname(f.date_id) AS day_name,
       CAST(isodow(f.date_id) > 5 AS INT) AS is_weekend,
       f.total_hours, f.total_sessions, f.first_in_time, f.last_out_time, f.avg_session_hours
FROM fact f LEFT JOIN holders h USING (badge_id)
