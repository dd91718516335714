-- Per IN date: entries, closed entries and open entries.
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
SELECT CAST(event_time AS DATE) AS day, count(*) AS ins,
       count(*) FILTER (WHERE next_type = 'OUT') AS closed_ins,
       count(*) FILTER (WHERE next_id IS NULL OR (next_type IS NOT NULL AND next_type <> 'OUT')) AS open_ins
FROM paired WHERE event_type = 'IN' GROUP BY 1
