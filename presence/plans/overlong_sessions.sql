-- Completed sessions longer than 24 hours.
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
SELECT event_id, badge_id, event_time AS in_time, next_time AS out_time,
       (epoch_us(next_time) - epoch_us(event_time)) / 3600000000.0 AS hours
FROM paired
WHERE event_type = 'IN' AND next_type = 'OUT'
  AND epoch_us(next_time) - epoch_us(event_time) > 86400000000
