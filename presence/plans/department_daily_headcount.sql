-- Distinct rostered people swiping per day, role and department.
WITH ev AS (SELECT DISTINCT badge_id, CAST(event_time AS DATE) AS day FROM badge_swipes
            WHERE badge_id IS NOT NULL AND event_time IS NOT NULL),
roster AS (SELECT badge_id, 'student' AS role, department FROM students
           UNION ALL SELECT badge_id, 'teacher', department FROM teachers)
SELECT e.day, r.role, r.department, count(DISTINCT e.badge_id) AS people
FROM ev e JOIN roster r ON r.badge_id = e.badge_id
GROUP BY 1, 2, 3
