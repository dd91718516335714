-- Swipes per clock hour of event_time, one per event_id, by type.
WITH ev AS (
    SELECT DISTINCT event_id, badge_id, event_time, event_type
    FROM badge_swipes
    WHERE badge_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT date_trunc('hour', event_time) AS window_start,
       count(*) FILTER (WHERE event_type = 'IN') AS ins,
       count(*) FILTER (WHERE event_type = 'OUT') AS outs,
       count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN ('IN', 'OUT')) AS others
FROM ev GROUP BY 1
