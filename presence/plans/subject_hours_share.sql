-- Each subject's share of all teacher envelope hours.
WITH fact AS (
    SELECT badge_id, CAST(event_time AS DATE) AS date_id,
           (epoch_us(max(event_time) FILTER (WHERE event_type = 'OUT'))
            - epoch_us(min(event_time) FILTER (WHERE event_type = 'IN'))) / 3600000000.0 AS total_hours
    FROM badge_swipes
    WHERE badge_id IS NOT NULL AND event_time IS NOT NULL
      AND CAST(event_time AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
    GROUP BY badge_id, CAST(event_time AS DATE)
)
, per_subject AS (
    SELECT t.department AS subject, sum(f.total_hours) AS total_hours
    FROM fact f JOIN teachers t ON t.badge_id = f.badge_id GROUP BY 1
)
SELECT subject, total_hours, total_hours / sum(coalesce(total_hours, 0)) OVER () AS share
FROM per_subject
