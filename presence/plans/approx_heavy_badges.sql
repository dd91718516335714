-- Badges holding more than 1% of all events (one per event_id), exact counts.
WITH ev AS (
    SELECT DISTINCT event_id, badge_id, event_time, event_type
    FROM badge_swipes
    WHERE badge_id IS NOT NULL AND event_time IS NOT NULL
), per_badge AS (SELECT badge_id, count(*) AS events FROM ev GROUP BY badge_id)
SELECT badge_id, events, events / (SELECT count(*) FROM ev) AS share
FROM per_badge WHERE events > 0.01 * (SELECT count(*) FROM ev)
