-- Runs of successive school days without an entry, for every rostered person.
WITH people AS (
    SELECT badge_id, max(role) AS person_type
    FROM (SELECT badge_id, 'student' AS role FROM students UNION ALL SELECT badge_id, 'teacher' FROM teachers)
    GROUP BY badge_id
), attended AS (
    SELECT DISTINCT badge_id, CAST(event_time AS DATE) AS day
    FROM badge_swipes SEMI JOIN people USING (badge_id)
    WHERE event_type = 'IN' AND CAST(event_time AS DATE) BETWEEN DATE '2024-09-01' AND DATE '2025-04-08'
), school AS (
    SELECT day, row_number() OVER (ORDER BY day) AS n
    FROM attended WHERE isodow(day) <= 5
    GROUP BY day HAVING count(*) * 10 >= (SELECT count(*) FROM people)
), missed AS (
    SELECT p.badge_id, p.person_type, s.day, s.n - row_number() OVER (PARTITION BY p.badge_id ORDER BY s.n) AS run
    FROM people p CROSS JOIN school s
    WHERE NOT EXISTS (SELECT 1 FROM attended a WHERE a.badge_id = p.badge_id AND a.day = s.day)
)
SELECT badge_id, person_type, min(day) AS first_day, max(day) AS last_day, count(*) AS school_days
FROM missed GROUP BY badge_id, person_type, run
