-- All swipes of BADGE000001, one per event_id.
SELECT DISTINCT event_id, badge_id, event_time, event_type
FROM badge_swipes WHERE badge_id = 'BADGE000001'
