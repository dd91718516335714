-- Strict daily fact for every day of 2024-09-01..2025-04-08 (range join of
-- sessions to days); only positive pieces count.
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
, sessions AS (
    SELECT badge_id, event_time AS in_time, next_time AS out_time
    FROM paired WHERE event_type = 'IN' AND next_type = 'OUT'
), days AS (
    SELECT CAST(d AS DATE) AS date_id
    FROM generate_series(DATE '2024-09-01', DATE '2025-04-08', INTERVAL 1 DAY) t(d)
), pieces AS (
    SELECT s.badge_id, d.date_id,
           greatest(s.in_time, CAST(d.date_id AS TIMESTAMP)) AS ps,
           least(s.out_time, CAST(d.date_id + 1 AS TIMESTAMP)) AS pe
    FROM sessions s JOIN days d
      ON s.in_time < CAST(d.date_id + 1 AS TIMESTAMP)
     AND s.out_time > CAST(d.date_id AS TIMESTAMP)
)
SELECT badge_id, date_id,
       sum(epoch_us(pe) - epoch_us(ps)) / 3600000000.0 AS total_hours,
       count(*) AS total_sessions,
       min(ps) AS first_in_time,
       max(pe) AS last_out_time,
       sum(epoch_us(pe) - epoch_us(ps)) / 3600000000.0 / count(*) AS avg_session_hours
FROM pieces
WHERE pe > ps
GROUP BY badge_id, date_id
