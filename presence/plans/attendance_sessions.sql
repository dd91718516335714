-- Sessions behind the monthly fact: every IN that has a next event.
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
SELECT p.event_id, p.badge_id,
       CASE WHEN t.badge_id IS NOT NULL THEN 'teacher' ELSE 'student' END AS person_type,
       p.event_time AS in_time, p.next_time AS out_time,
       (epoch_us(p.next_time) - epoch_us(p.event_time)) / 3600000000.0 AS session_hours
FROM paired p
LEFT JOIN (SELECT DISTINCT badge_id FROM teachers) t ON t.badge_id = p.badge_id
WHERE p.event_type = 'IN' AND p.next_id IS NOT NULL
