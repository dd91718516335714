-- Envelope fact rows with their calendar date.
WITH fact AS (
    SELECT badge_id, CAST(event_time AS DATE) AS date_id,
           min(event_time) FILTER (WHERE event_type = 'IN') AS first_in_time,
           max(event_time) FILTER (WHERE event_type = 'OUT') AS last_out_time,
           (epoch_us(max(event_time) FILTER (WHERE event_type = 'OUT'))
            - epoch_us(min(event_time) FILTER (WHERE event_type = 'IN'))) AS total_us,
           (epoch_us(max(event_time) FILTER (WHERE event_type = 'OUT'))
            - epoch_us(min(event_time) FILTER (WHERE event_type = 'IN'))) / 3600000000.0 AS total_hours
    FROM badge_swipes
    WHERE badge_id IS NOT NULL AND event_time IS NOT NULL
      AND CAST(event_time AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
    GROUP BY badge_id, CAST(event_time AS DATE)
)
SELECT badge_id, date_id AS full_date, total_hours FROM fact
