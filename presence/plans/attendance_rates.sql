-- Attended share of school days per department, role and for everybody, per month and for the whole range.
WITH roster AS (
    SELECT badge_id, 1 AS source, teacher_id AS id, 'teacher' AS person_type, department FROM teachers
    UNION ALL SELECT badge_id, 2, student_id, 'student', department FROM students
), people AS (
    SELECT badge_id, person_type, department FROM roster
    QUALIFY row_number() OVER (PARTITION BY badge_id ORDER BY source, id) = 1
), attended AS (
    SELECT DISTINCT badge_id, CAST(event_time AS DATE) AS day
    FROM badge_swipes SEMI JOIN people USING (badge_id)
    WHERE event_type = 'IN' AND CAST(event_time AS DATE) BETWEEN DATE '2024-09-01' AND DATE '2025-04-08'
), school AS (
    SELECT day FROM attended WHERE isodow(day) <= 5
    GROUP BY day HAVING count(*) * 10 >= (SELECT count(*) FROM people)
), possible AS (
    SELECT p.badge_id, p.person_type, p.department, CAST(year(s.day) AS INTEGER) AS year,
           CAST(month(s.day) AS INTEGER) AS month, CAST(a.badge_id IS NOT NULL AS INTEGER) AS came
    FROM people p CROSS JOIN school s LEFT JOIN attended a ON a.badge_id = p.badge_id AND a.day = s.day
)
SELECT CASE WHEN grouping(person_type) = 1 THEN 'all' WHEN grouping(department) = 1 THEN 'role' ELSE 'department' END AS level,
       year, month, person_type, department, count(DISTINCT badge_id) AS people, count(*) AS possible_days,
       CAST(sum(came) AS BIGINT) AS attended_days, sum(came) / count(*) AS attendance_rate
FROM possible
GROUP BY GROUPING SETS ((year, month, person_type, department), (year, month, person_type), (year, month),
                        (person_type, department), (person_type), ())
