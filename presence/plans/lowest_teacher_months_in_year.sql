-- The ten lowest teacher person-months in 2025.
WITH ev AS (
    SELECT DISTINCT event_id, badge_id, event_time, event_type
    FROM badge_swipes
    WHERE badge_id IS NOT NULL AND event_time IS NOT NULL
), paired AS (
    SELECT *, lead(event_time) OVER w AS next_time, lead(event_id) OVER w AS next_id
    FROM ev
    WINDOW w AS (PARTITION BY badge_id ORDER BY event_time, event_id)
), monthly AS (
    SELECT p.badge_id,
           CASE WHEN t.badge_id IS NOT NULL THEN 'teacher' ELSE 'student' END AS person_type,
           CAST(year(p.event_time) AS INTEGER) AS year,
           CAST(month(p.event_time) AS INTEGER) AS month,
           CAST((sum(epoch_us(p.next_time) - epoch_us(p.event_time)) + 18000000) // 36000000 AS DOUBLE) / 100 AS total_hours,
           count(*) AS session_count
    FROM paired p
    LEFT JOIN (SELECT DISTINCT badge_id FROM teachers) t ON t.badge_id = p.badge_id
    WHERE p.event_type = 'IN' AND p.next_id IS NOT NULL
    GROUP BY ALL
)
SELECT t.name AS teacher_name, t.department AS subject, m.badge_id, m.month, m.total_hours
FROM monthly m JOIN teachers t ON t.badge_id = m.badge_id
WHERE m.person_type = 'teacher' AND m.year = 2025
ORDER BY m.total_hours ASC, m.badge_id, m.month
LIMIT 10
