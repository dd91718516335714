-- Per swipe date: events, events logged a day or more late, largest delay.
WITH one AS (SELECT DISTINCT event_id, event_time, ingested_at FROM badge_swipes WHERE event_time IS NOT NULL)
SELECT CAST(event_time AS DATE) AS day, count(*) AS events,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(event_time) >= 86400000000) AS late_events,
       max(epoch_us(ingested_at) - epoch_us(event_time)) / 3600000000.0 AS max_delay_hours
FROM one GROUP BY 1
