-- One row per real swipe: the smallest event_id of each badge, time and type.
WITH one AS (SELECT DISTINCT * FROM badge_swipes)
SELECT * FROM one
QUALIFY row_number() OVER (PARTITION BY badge_id, event_time, event_type ORDER BY event_id) = 1
