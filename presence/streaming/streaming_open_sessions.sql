-- Badges whose last event in (event_time, event_id) order is an IN.
WITH ev AS (
    SELECT DISTINCT event_id, badge_id, event_time, event_type
    FROM badge_swipes
    WHERE badge_id IS NOT NULL AND event_time IS NOT NULL
), last AS (
    SELECT * FROM ev
    QUALIFY row_number() OVER (PARTITION BY badge_id ORDER BY event_time DESC, event_id DESC) = 1
)
SELECT badge_id, event_id, event_time AS in_time FROM last WHERE event_type = 'IN'
