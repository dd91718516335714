-- Dense sequence numbers of events in (event_time, event_id) order.
WITH ev AS (
    SELECT DISTINCT event_id, badge_id, event_time, event_type
    FROM badge_swipes
    WHERE badge_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT event_id, row_number() OVER (ORDER BY event_time, event_id) AS seq FROM ev
