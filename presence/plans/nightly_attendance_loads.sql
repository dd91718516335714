-- Strict fact of each day of 2024-09-01..2025-04-08, from the swipes that had arrived by the day's end.
WITH days AS (
    SELECT CAST(d AS DATE) AS date_id, d AS since, d + INTERVAL 1 DAY AS until
    FROM generate_series(TIMESTAMP '2024-09-01', TIMESTAMP '2025-04-08', INTERVAL 1 DAY) t(d)
), ev AS (
    SELECT DISTINCT event_id, badge_id, event_time, event_type, ingested_at
    FROM badge_swipes WHERE badge_id IS NOT NULL AND event_time IS NOT NULL
), paired AS (
    SELECT d.date_id, d.since, d.until, e.badge_id, e.event_type, e.event_time,
           lead(e.event_time) OVER w AS next_time, lead(e.event_type) OVER w AS next_type
    FROM days d JOIN ev e ON e.ingested_at < d.until
    WINDOW w AS (PARTITION BY d.date_id, e.badge_id ORDER BY e.event_time, e.event_id)
), pieces AS (
    SELECT badge_id, date_id, greatest(event_time, since) AS ps, least(next_time, until) AS pe
    FROM paired WHERE event_type = 'IN' AND next_type = 'OUT'
)
SELECT badge_id, date_id, sum(epoch_us(pe) - epoch_us(ps)) / 3600000000.0 AS total_hours, count(*) AS total_sessions,
       min(ps) AS first_in_time, max(pe) AS last_out_time,
       sum(epoch_us(pe) - epoch_us(ps)) / 3600000000.0 / count(*) AS avg_session_hours
FROM pieces WHERE pe > ps
GROUP BY badge_id, date_id
