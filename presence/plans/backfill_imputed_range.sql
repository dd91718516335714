-- Imputed daily fact for every day of 2024-09-01..2025-04-08.
WITH ev AS (
    SELECT DISTINCT event_id, badge_id, event_time, event_type
    FROM badge_swipes
    WHERE badge_id IS NOT NULL AND event_time IS NOT NULL
), paired AS (
    SELECT *,
           lead(event_time) OVER w AS next_time,
           lead(event_type) OVER w AS next_type,
           lead(event_id) OVER w AS next_id
    FROM ev
    WINDOW w AS (PARTITION BY badge_id ORDER BY event_time, event_id)
)
, ins AS (
    SELECT badge_id, event_time, next_time,
           (next_time IS NULL OR (next_type IS NOT NULL AND next_type <> 'OUT')) AS is_open
    FROM paired WHERE event_type = 'IN'
), days AS (
    SELECT CAST(d AS DATE) AS date_id
    FROM generate_series(DATE '2024-09-01', DATE '2025-04-08', INTERVAL 1 DAY) t(d)
), pieces AS (
    SELECT i.badge_id, d.date_id,
           greatest(i.event_time, CAST(d.date_id AS TIMESTAMP)) AS ps,
           CASE WHEN i.is_open THEN CAST(CAST(i.event_time AS DATE) + 1 AS TIMESTAMP)
                ELSE least(i.next_time, CAST(d.date_id + 1 AS TIMESTAMP)) END AS pe
    FROM ins i JOIN days d
      ON CAST(i.event_time AS DATE) <= d.date_id
     AND ((i.is_open AND CAST(i.event_time AS DATE) = d.date_id)
            OR (NOT i.is_open AND CAST(i.next_time AS DATE) >= d.date_id))
), measured AS (
    SELECT *, epoch_us(pe) - epoch_us(ps) AS us FROM pieces
), agg AS (
    SELECT badge_id, date_id,
           sum(us) / 3600000000.0 AS total_hours,
           count(*) FILTER (WHERE us > 0) AS total_sessions,
           min(ps) AS first_in_time,
           max(pe) AS last_out_time,
           coalesce(avg(us) FILTER (WHERE us <> 0) / 3600000000.0, 0.0) AS avg_session_hours
    FROM measured
    GROUP BY badge_id, date_id
)
SELECT * FROM agg
UNION ALL
SELECT 'NO_ATTENDANCE', d.date_id, 0.0, 0, NULL, NULL, 0.0
FROM days d
WHERE NOT EXISTS (SELECT 1 FROM agg a WHERE a.date_id = d.date_id)
