-- Envelope hours and distinct dates per weekday.
WITH fact AS (
    SELECT badge_id, CAST(event_time AS DATE) AS date_id,
           (epoch_us(max(event_time) FILTER (WHERE event_type = 'OUT'))
            - epoch_us(min(event_time) FILTER (WHERE event_type = 'IN'))) / 3600000000.0 AS total_hours
    FROM badge_swipes
    WHERE badge_id IS NOT NULL AND event_time IS NOT NULL
      AND CAST(event_time AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
    GROUP BY badge_id, CAST(event_time AS DATE)
)
SELECT dayname(date_id) AS day_name, CAST(dayofweek(date_id) AS INTEGER) AS day_of_week,
       sum(total_hours) AS total_hours, count(DISTINCT date_id) AS days
FROM fact GROUP BY 1, 2
