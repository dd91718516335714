-- Badges whose last swipe up to 2024-12-10 12:00 is an IN that day.
WITH ev AS (
    SELECT DISTINCT event_id, badge_id, event_time, event_type
    FROM badge_swipes
    WHERE badge_id IS NOT NULL AND event_time IS NOT NULL
)
, last AS (
    SELECT * FROM ev WHERE event_time <= TIMESTAMP '2024-12-10 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY badge_id ORDER BY event_time DESC, event_id DESC) = 1
)
SELECT badge_id, event_id, event_time AS in_time FROM last
WHERE event_type = 'IN' AND CAST(event_time AS DATE) = DATE '2024-12-10'
