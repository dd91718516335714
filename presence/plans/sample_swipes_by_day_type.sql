-- Swipes kept by an MD5 draw of event_id below their weekday's rate.
WITH one AS (SELECT DISTINCT event_id, badge_id, event_time, event_type FROM badge_swipes WHERE event_time IS NOT NULL)
SELECT * FROM one
WHERE CAST(('0x' || substr(md5(CAST(event_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0
      < CASE dayofweek(event_time) WHEN 0 THEN 0.0 WHEN 6 THEN 0.5 ELSE 0.9 END
