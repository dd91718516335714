-- Per badge and month of the term, hours under the four policies.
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
), ins AS (
    SELECT badge_id, event_time, next_time,
           (next_time IS NULL OR (next_type IS NOT NULL AND next_type <> 'OUT')) AS is_open
    FROM paired WHERE event_type = 'IN'
), imp_days AS (
    SELECT CAST(d AS DATE) AS date_id
    FROM generate_series(DATE '2024-09-01', DATE '2025-04-08', INTERVAL 1 DAY) t(d)
), imputed AS (
    SELECT i.badge_id, d.date_id,
           sum(epoch_us(CASE WHEN i.is_open THEN CAST(CAST(i.event_time AS DATE) + 1 AS TIMESTAMP)
                             ELSE least(i.next_time, CAST(d.date_id + 1 AS TIMESTAMP)) END)
               - epoch_us(greatest(i.event_time, CAST(d.date_id AS TIMESTAMP)))) AS total_us
    FROM ins i JOIN imp_days d
      ON CAST(i.event_time AS DATE) <= d.date_id
     AND ((i.is_open AND CAST(i.event_time AS DATE) = d.date_id)
          OR (NOT i.is_open AND CAST(i.next_time AS DATE) >= d.date_id))
    GROUP BY i.badge_id, d.date_id
), monthly AS (
    SELECT p.badge_id,
           CAST(year(p.event_time) AS INTEGER) AS year,
           CAST(month(p.event_time) AS INTEGER) AS month,
           CAST((sum(epoch_us(p.next_time) - epoch_us(p.event_time)) + 18000000) // 36000000 AS DOUBLE) / 100 AS total_hours
    FROM paired p
    WHERE p.event_type = 'IN' AND p.next_id IS NOT NULL
    GROUP BY ALL
), fact AS (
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
, stacked AS (
    SELECT badge_id, year(date_id) AS y, month(date_id) AS m, total_us AS s, NULL::BIGINT AS i, NULL::BIGINT AS e, NULL::DOUBLE AS mo FROM strict
    UNION ALL SELECT badge_id, year(date_id), month(date_id), NULL, total_us, NULL, NULL FROM imputed
    UNION ALL SELECT badge_id, year(date_id), month(date_id), NULL, NULL, total_us, NULL FROM fact
              WHERE date_id BETWEEN DATE '2024-09-01' AND DATE '2025-04-08'
    UNION ALL SELECT badge_id, year, month, NULL, NULL, NULL, total_hours FROM monthly
              WHERE year * 100 + month BETWEEN 202409 AND 202504
)
SELECT badge_id, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month,
       sum(s) / 3600000000.0 AS strict_hours, sum(i) / 3600000000.0 AS imputed_hours,
       sum(e) / 3600000000.0 AS envelope_hours, sum(mo) AS monthly_hours
FROM stacked GROUP BY 1, 2, 3
