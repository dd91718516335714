-- Each badge's longest run of consecutive entry days.
WITH ev AS (
    SELECT DISTINCT event_id, badge_id, event_time, event_type
    FROM badge_swipes
    WHERE badge_id IS NOT NULL AND event_time IS NOT NULL
)
, days AS (SELECT DISTINCT badge_id, CAST(event_time AS DATE) AS day FROM ev WHERE event_type = 'IN'),
islands AS (
    SELECT badge_id, day, day - CAST(row_number() OVER (PARTITION BY badge_id ORDER BY day) AS INTEGER) AS g FROM days
), runs AS (
    SELECT badge_id, count(*) AS streak_days, min(day) AS streak_start, max(day) AS streak_end
    FROM islands GROUP BY badge_id, g
)
SELECT badge_id, streak_days, streak_start, streak_end FROM runs
QUALIFY row_number() OVER (PARTITION BY badge_id ORDER BY streak_days DESC, streak_start) = 1
