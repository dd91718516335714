-- Distinct badges in a completed session during each clock hour of the term.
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
    SELECT badge_id, event_time AS in_time, next_time AS out_time FROM paired
    WHERE event_type = 'IN' AND next_type = 'OUT'
), slots AS (
    SELECT s AS slot_start FROM generate_series(TIMESTAMP '2024-09-01 00:00:00', TIMESTAMP '2025-04-08 23:00:00', INTERVAL 1 HOUR) t(s)
)
SELECT sl.slot_start, count(DISTINCT se.badge_id) AS people
FROM slots sl JOIN sessions se
  ON se.in_time < sl.slot_start + INTERVAL 1 HOUR AND se.out_time > sl.slot_start AND se.out_time > se.in_time
GROUP BY sl.slot_start
