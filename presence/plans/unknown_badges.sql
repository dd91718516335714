-- Swiping badges in neither roster.
WITH ev AS (
    SELECT DISTINCT event_id, badge_id, event_time, event_type
    FROM badge_swipes
    WHERE badge_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT badge_id, count(*) AS events, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM ev
WHERE badge_id NOT IN (SELECT badge_id FROM students UNION SELECT badge_id FROM teachers)
GROUP BY badge_id
