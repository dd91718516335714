-- Event table after loading the main log: valid rows, one per event_id.
SELECT DISTINCT event_id, badge_id, event_time, event_type, ingested_at
FROM badge_swipes
WHERE badge_id IS NOT NULL AND event_time IS NOT NULL
  AND (event_type IS NULL OR event_type IN ('IN', 'OUT'))
