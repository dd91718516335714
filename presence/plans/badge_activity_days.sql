-- Per badge and day with swipes: first and last swipe, swipes, entries, exits.
WITH ev AS (
    SELECT DISTINCT event_id, badge_id, event_time, event_type
    FROM badge_swipes
    WHERE badge_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT badge_id, CAST(event_time AS DATE) AS day, min(event_time) AS first_swipe,
       max(event_time) AS last_swipe, count(*) AS swipes,
       count(*) FILTER (WHERE event_type = 'IN') AS ins,
       count(*) FILTER (WHERE event_type = 'OUT') AS outs
FROM ev GROUP BY 1, 2
