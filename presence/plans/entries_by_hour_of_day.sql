-- Per clock hour of the day over 2024-09-01..2025-04-08: entries, exits, distinct badges.
WITH ev AS (
    SELECT DISTINCT event_id, badge_id, event_time, event_type
    FROM badge_swipes
    WHERE badge_id IS NOT NULL AND event_time IS NOT NULL
      AND CAST(event_time AS DATE) BETWEEN DATE '2024-09-01' AND DATE '2025-04-08'
)
SELECT CAST(hour(event_time) AS INTEGER) AS hour_of_day,
       count(*) FILTER (WHERE event_type = 'IN') AS entries,
       count(*) FILTER (WHERE event_type = 'OUT') AS exits,
       count(DISTINCT badge_id) AS badges
FROM ev GROUP BY 1
