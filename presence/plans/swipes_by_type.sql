-- Stored swipe rows per exact event_type value.
SELECT event_type, count(*) AS events FROM badge_swipes GROUP BY event_type
