-- Stored swipe rows of teachers and of everyone else.
SELECT CASE WHEN s.badge_id IN (SELECT badge_id FROM teachers) THEN 'teacher' ELSE 'student' END AS person_type,
       count(*) AS events
FROM badge_swipes s GROUP BY 1
