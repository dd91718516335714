-- Rejected swipes of both logs with what can be read from them.
WITH rejected AS (
    SELECT DISTINCT 'main' AS source, event_id, badge_id, event_time, event_type
    FROM badge_swipes
    WHERE badge_id IS NULL OR event_time IS NULL OR event_type NOT IN ('IN', 'OUT')
    UNION ALL
    SELECT DISTINCT 'annex', event_id, badge_id, coalesce(standard, day_first), event_type
    FROM (
        SELECT *,
               CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?')
                    THEN TRY_CAST(replace(event_time, 'T', ' ') AS TIMESTAMP) END AS standard,
               CASE WHEN regexp_full_match(event_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
                    THEN TRY_CAST(event_time[7:10] || '-' || event_time[4:5] || '-' || event_time[1:2] || event_time[11:]
                                  AS TIMESTAMP) END AS day_first
        FROM swipe_exports)
    WHERE badge_id IS NULL OR standard IS NULL OR event_type NOT IN ('IN', 'OUT')
), read_types AS (
    SELECT source, event_id, badge_id, event_time,
           CASE WHEN upper(trim(event_type, ' ')) IN ('IN', 'ENTRY') THEN 'IN'
                WHEN upper(trim(event_type, ' ')) IN ('OUT', 'EXIT') THEN 'OUT'
                ELSE event_type END AS event_type
    FROM rejected
)
SELECT *, badge_id IS NOT NULL AND event_time IS NOT NULL
          AND (event_type IS NULL OR event_type IN ('IN', 'OUT')) AS repaired
FROM read_types
