-- Envelope hours of teachers versus everyone else.
WITH fact AS (
    SELECT badge_id, CAST(event_time AS DATE) AS date_id,
           (epoch_us(max(event_time) FILTER (WHERE event_type = 'OUT'))
            - epoch_us(min(event_time) FILTER (WHERE event_type = 'IN'))) / 3600000000.0 AS total_hours
    FROM badge_swipes
    WHERE badge_id IS NOT NULL AND event_time IS NOT NULL
      AND CAST(event_time AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
    GROUP BY badge_id, CAST(event_time AS DATE)
)
SELECT CASE WHEN f.badge_id IN (SELECT badge_id FROM teachers) THEN 'Teacher' ELSE 'Student' END AS person_type,
       sum(f.total_hours) AS total_hours
FROM fact f GROUP BY 1
