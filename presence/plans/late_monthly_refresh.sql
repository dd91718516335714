-- The monthly roll-up over all swipes, with the months whose days differ from those known at the cutoff.
WITH ev AS (
    SELECT DISTINCT event_id, badge_id, event_time, event_type, ingested_at
    FROM badge_swipes WHERE badge_id IS NOT NULL AND event_time IS NOT NULL
), known AS (
    SELECT 'before' AS run, * FROM ev WHERE ingested_at < TIMESTAMP '2025-01-01'
    UNION ALL SELECT 'after', * FROM ev
), paired AS (
    SELECT *, lead(event_time) OVER w AS out_time, lead(event_type) OVER w AS next_type
    FROM known WINDOW w AS (PARTITION BY run, badge_id ORDER BY event_time, event_id)
), days AS (
    SELECT CAST(d AS DATE) AS date_id FROM generate_series(DATE '2024-09-01', DATE '2025-04-08', INTERVAL 1 DAY) t(d)
), pieces AS (
    SELECT p.run, p.badge_id, d.date_id, greatest(p.event_time, CAST(d.date_id AS TIMESTAMP)) AS since,
           least(p.out_time, CAST(d.date_id + 1 AS TIMESTAMP)) AS until
    FROM paired p JOIN days d
      ON p.event_time < CAST(d.date_id + 1 AS TIMESTAMP) AND p.out_time > CAST(d.date_id AS TIMESTAMP)
    WHERE p.event_type = 'IN' AND p.next_type = 'OUT' AND p.out_time > p.event_time
), fact AS (
    SELECT run, badge_id, date_id, CAST(sum(epoch_us(until) - epoch_us(since)) AS BIGINT) AS us, count(*) AS sessions,
           min(since) AS first_in, max(until) AS last_out
    FROM pieces GROUP BY run, badge_id, date_id
), changed AS (
    SELECT DISTINCT date_trunc('month', date_id) AS month
    FROM (SELECT badge_id, date_id, us, sessions, first_in, last_out FROM fact
          GROUP BY badge_id, date_id, us, sessions, first_in, last_out HAVING count(*) = 1)
)
SELECT badge_id, CAST(year(date_id) AS INTEGER) AS year, CAST(month(date_id) AS INTEGER) AS month, count(*) AS days,
       sum(us) / 3600000000.0 AS total_hours, CAST(sum(sessions) AS BIGINT) AS total_sessions,
       sum(us) / 3600000000.0 / count(*) AS avg_hours_per_day,
       bool_or(date_trunc('month', date_id) IN (SELECT month FROM changed)) AS refreshed
FROM fact WHERE run = 'after' GROUP BY 1, 2, 3
