-- Rule violations of the raw swipe log, one row per rule.
SELECT 'primary_key_event_id' AS rule,
       (SELECT count(*) FROM (SELECT event_id FROM badge_swipes GROUP BY event_id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'not_null_badge_id', count(*) FILTER (WHERE badge_id IS NULL) FROM badge_swipes
UNION ALL SELECT 'not_null_event_time', count(*) FILTER (WHERE event_time IS NULL) FROM badge_swipes
UNION ALL SELECT 'check_event_type', count(*) FILTER (WHERE event_type IS NOT NULL AND event_type NOT IN ('IN', 'OUT')) FROM badge_swipes
