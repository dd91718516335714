-- The first five teacher swipes by time and id.
WITH ev AS (
    SELECT DISTINCT event_id, badge_id, event_time, event_type
    FROM badge_swipes
    WHERE badge_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT event_id, badge_id, event_time, event_type FROM ev
WHERE badge_id IN (SELECT badge_id FROM teachers)
ORDER BY event_time, event_id LIMIT 5
