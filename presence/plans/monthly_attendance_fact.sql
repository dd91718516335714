-- Monthly fact: per badge and IN month, hours from each IN to its next event
-- of any type, rounded to 2 places (halves up); fact_id numbers rows by key.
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
    SELECT badge_id, event_time, next_time FROM paired
    WHERE event_type = 'IN' AND next_id IS NOT NULL
), monthly AS (
    SELECT s.badge_id,
           CASE WHEN t.badge_id IS NOT NULL THEN 'teacher' ELSE 'student' END AS person_type,
           CAST(year(s.event_time) AS INTEGER) AS year,
           CAST(month(s.event_time) AS INTEGER) AS month,
           CAST((sum(epoch_us(s.next_time) - epoch_us(s.event_time)) + 18000000) // 36000000 AS DOUBLE) / 100 AS total_hours,
           count(*) AS session_count
    FROM sessions s
    LEFT JOIN (SELECT DISTINCT badge_id FROM teachers) t ON t.badge_id = s.badge_id
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY badge_id, year, month) AS fact_id, *
FROM monthly
