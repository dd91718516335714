-- The ten smallest event ids of the swipe log, as stored.
SELECT DISTINCT * FROM badge_swipes
WHERE event_id IN (SELECT DISTINCT event_id FROM badge_swipes ORDER BY event_id LIMIT 10)
