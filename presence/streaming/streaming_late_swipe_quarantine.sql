-- Swipes logged more than 48 hours after their time, one per event_id.
SELECT DISTINCT event_id, badge_id, event_time, event_type, ingested_at,
       (epoch_us(ingested_at) - epoch_us(event_time)) / 3600000000.0 AS delay_hours
FROM badge_swipes
WHERE event_time IS NOT NULL
  AND epoch_us(ingested_at) - epoch_us(event_time) > 172800000000
