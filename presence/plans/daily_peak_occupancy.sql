-- The most badges inside at one moment of each day: counted anew at every moment somebody enters.
WITH ev AS (
    SELECT DISTINCT event_id, badge_id, event_time, event_type
    FROM badge_swipes WHERE badge_id IS NOT NULL AND event_time IS NOT NULL
), paired AS (
    SELECT *, lead(event_time) OVER w AS out_time, lead(event_type) OVER w AS next_type
    FROM ev WINDOW w AS (PARTITION BY badge_id ORDER BY event_time, event_id)
), days AS (
    SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2024-09-01', DATE '2025-04-08', INTERVAL 1 DAY) t(d)
), stays AS (
    SELECT d.day, greatest(p.event_time, CAST(d.day AS TIMESTAMP)) AS since, least(p.out_time, CAST(d.day + 1 AS TIMESTAMP)) AS until
    FROM paired p JOIN days d ON p.event_time < CAST(d.day + 1 AS TIMESTAMP) AND p.out_time > CAST(d.day AS TIMESTAMP)
    WHERE p.event_type = 'IN' AND p.next_type = 'OUT' AND p.out_time > p.event_time
), moments AS (
    SELECT m.day, m.since AS moment, count(*) AS people
    FROM (SELECT DISTINCT day, since FROM stays) m
    JOIN stays s ON s.day = m.day AND s.since <= m.since AND s.until > m.since
    GROUP BY m.day, m.since
)
SELECT day, people AS peak_people, moment AS peak_from
FROM moments QUALIFY row_number() OVER (PARTITION BY day ORDER BY people DESC, moment) = 1
