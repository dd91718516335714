-- Overlapping sessions of one badge in the two reader logs.
WITH main AS (
    SELECT DISTINCT event_id, badge_id, event_time, event_type
    FROM badge_swipes
    WHERE badge_id IS NOT NULL AND event_time IS NOT NULL AND (event_type IS NULL OR event_type IN ('IN', 'OUT'))
), annex AS (
    SELECT DISTINCT event_id, badge_id, TRY_CAST(replace(event_time, 'T', ' ') AS TIMESTAMP) AS event_time, event_type
    FROM swipe_exports
    WHERE badge_id IS NOT NULL AND (event_type IS NULL OR event_type IN ('IN', 'OUT'))
      AND regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?')
      AND TRY_CAST(replace(event_time, 'T', ' ') AS TIMESTAMP) IS NOT NULL
), paired AS (
    SELECT site, badge_id, event_id, event_type, event_time AS since, lead(event_time) OVER w AS until,
           lead(event_type) OVER w AS next_type
    FROM (SELECT 'main' AS site, * FROM main UNION ALL SELECT 'annex', * FROM annex)
    WINDOW w AS (PARTITION BY site, badge_id ORDER BY event_time, event_id)
), sessions AS (
    SELECT * FROM paired WHERE event_type = 'IN' AND next_type = 'OUT'
)
SELECT m.badge_id, m.event_id AS main_event_id, a.event_id AS annex_event_id,
       greatest(m.since, a.since) AS overlap_start, least(m.until, a.until) AS overlap_end,
       (epoch_us(least(m.until, a.until)) - epoch_us(greatest(m.since, a.since))) / 3600000000.0 AS overlap_hours
FROM sessions m JOIN sessions a USING (badge_id)
WHERE m.site = 'main' AND a.site = 'annex' AND greatest(m.since, a.since) < least(m.until, a.until)
