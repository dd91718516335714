-- Envelope daily fact: per badge and calendar day (2024-01-01..2025-12-31),
-- first IN to last OUT of that day.
SELECT badge_id, CAST(event_time AS DATE) AS date_id,
       (epoch_us(max(event_time) FILTER (WHERE event_type = 'OUT'))
        - epoch_us(min(event_time) FILTER (WHERE event_type = 'IN'))) / 3600000000.0 AS total_hours,
       CAST(1 AS BIGINT) AS total_sessions,
       min(event_time) FILTER (WHERE event_type = 'IN') AS first_in_time,
       max(event_time) FILTER (WHERE event_type = 'OUT') AS last_out_time,
       (epoch_us(max(event_time) FILTER (WHERE event_type = 'OUT'))
        - epoch_us(min(event_time) FILTER (WHERE event_type = 'IN'))) / 3600000000.0 AS avg_session_hours
FROM badge_swipes
WHERE badge_id IS NOT NULL AND event_time IS NOT NULL
  AND CAST(event_time AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
GROUP BY badge_id, CAST(event_time AS DATE)
