-- An IN row and an OUT row for every session of the session list.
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
, sessions AS (SELECT event_id, badge_id, event_time AS in_time, next_time AS out_time
               FROM paired WHERE event_type = 'IN' AND next_id IS NOT NULL)
SELECT event_id AS session_id, badge_id, in_time AS event_time, 'IN' AS event_type FROM sessions
UNION ALL
SELECT event_id, badge_id, out_time, 'OUT' FROM sessions
