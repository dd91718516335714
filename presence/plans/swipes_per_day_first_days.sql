-- Stored swipe rows per date for the ten earliest dates.
SELECT CAST(event_time AS DATE) AS day, count(*) AS events
FROM badge_swipes WHERE event_time IS NOT NULL
GROUP BY 1 ORDER BY 1 LIMIT 10
