-- The five student name-and-department groups with fewest hours.
WITH fact AS (
    SELECT badge_id, CAST(event_time AS DATE) AS date_id,
           (epoch_us(max(event_time) FILTER (WHERE event_type = 'OUT'))
            - epoch_us(min(event_time) FILTER (WHERE event_type = 'IN'))) / 3600000000.0 AS total_hours
    FROM badge_swipes
    WHERE badge_id IS NOT NULL AND event_time IS NOT NULL
      AND CAST(event_time AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
    GROUP BY badge_id, CAST(event_time AS DATE)
)
SELECT r.name AS student_name, r.department AS department, sum(f.total_hours) AS total_hours
FROM fact f JOIN students r ON r.badge_id = f.badge_id
GROUP BY 1, 2
ORDER BY total_hours ASC NULLS FIRST, student_name ASC NULLS FIRST, department ASC NULLS FIRST
LIMIT 5
