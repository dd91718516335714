-- Event table after loading the annex export: valid rows with parsed times.
SELECT DISTINCT event_id, badge_id,
       CAST(replace(event_time, 'T', ' ') AS TIMESTAMP) AS event_time, event_type
FROM swipe_exports
WHERE badge_id IS NOT NULL
  AND regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?')
  AND TRY_CAST(replace(event_time, 'T', ' ') AS TIMESTAMP) IS NOT NULL
  AND (event_type IS NULL OR event_type IN ('IN', 'OUT'))
