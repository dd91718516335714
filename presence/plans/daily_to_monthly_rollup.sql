-- The strict daily fact of the term rolled up to person-months.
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
), sessions AS (
    SELECT badge_id, event_time AS in_time, next_time AS out_time
    FROM paired WHERE event_type = 'IN' AND next_type = 'OUT'
), strict_days AS (
    SELECT CAST(d AS DATE) AS date_id
    FROM generate_series(DATE '2024-09-01', DATE '2025-04-08', INTERVAL 1 DAY) t(d)
), strict_pieces AS (
    SELECT s.badge_id, d.date_id,
           epoch_us(least(s.out_time, CAST(d.date_id + 1 AS TIMESTAMP)))
           - epoch_us(greatest(s.in_time, CAST(d.date_id AS TIMESTAMP))) AS us
    FROM sessions s JOIN strict_days d
      ON s.in_time < CAST(d.date_id + 1 AS TIMESTAMP) AND s.out_time > CAST(d.date_id AS TIMESTAMP)
), strict AS (
    SELECT badge_id, date_id, sum(us) AS total_us, sum(us) / 3600000000.0 AS total_hours,
           count(*) AS total_sessions
    FROM strict_pieces WHERE us > 0 GROUP BY badge_id, date_id
)
SELECT badge_id, CAST(year(date_id) AS INTEGER) AS year, CAST(month(date_id) AS INTEGER) AS month,
       count(*) AS days, sum(total_us) / 3600000000.0 AS total_hours,
       CAST(sum(total_sessions) AS BIGINT) AS total_sessions,
       sum(total_us) / 3600000000.0 / count(*) AS avg_hours_per_day
FROM strict GROUP BY 1, 2, 3
