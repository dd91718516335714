-- The ten teacher names with most envelope hours in 2024-09.
WITH fact AS (
    SELECT badge_id, CAST(event_time AS DATE) AS date_id,
           (epoch_us(max(event_time) FILTER (WHERE event_type = 'OUT'))
            - epoch_us(min(event_time) FILTER (WHERE event_type = 'IN'))) / 3600000000.0 AS total_hours
    FROM badge_swipes
    WHERE badge_id IS NOT NULL AND event_time IS NOT NULL
      AND CAST(event_time AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
    GROUP BY badge_id, CAST(event_time AS DATE)
)
SELECT t.name AS teacher_name, sum(f.total_hours) AS total_hours
FROM fact f JOIN teachers t ON t.badge_id = f.badge_id
WHERE year(f.date_id) = 2024 AND month(f.date_id) = 9
GROUP BY 1
ORDER BY total_hours DESC NULLS LAST, teacher_name ASC NULLS FIRST
LIMIT 10
