-- Each IN that had arrived by its deadline, 12 hours on, when no later event of the badge had happened and arrived.
WITH ev AS (
    SELECT DISTINCT event_id, badge_id, event_time, event_type, ingested_at
    FROM badge_swipes WHERE badge_id IS NOT NULL AND event_time IS NOT NULL
), entries AS (
    SELECT *, event_time + INTERVAL 12 HOUR AS alert_at FROM ev WHERE event_type = 'IN'
)
SELECT e.event_id, e.badge_id, e.event_time AS in_time, e.alert_at
FROM entries e
WHERE e.ingested_at <= e.alert_at
  AND e.alert_at <= (SELECT max(ingested_at) FROM badge_swipes)
  AND NOT EXISTS (
    SELECT 1 FROM ev f
    WHERE f.badge_id = e.badge_id AND (f.event_time, f.event_id) > (e.event_time, e.event_id)
      AND f.event_time <= e.alert_at AND f.ingested_at <= e.alert_at)
