-- Rosters plus usable feed badges in neither roster, numbered above each role's maximum.
WITH feed AS (SELECT DISTINCT * FROM roster_feed),
usable AS (
    SELECT *, lower(role) AS r FROM feed
    WHERE (lower(role) = 'student' AND regexp_full_match(badge_id, 'BADGE[0-9]{6}'))
       OR (lower(role) = 'teacher' AND regexp_full_match(badge_id, 'TEACHER[0-9]{5}'))
), earliest AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY badge_id ORDER BY received_at, feed_row_id) = 1
), known AS (
    SELECT badge_id FROM students UNION SELECT badge_id FROM teachers
), new AS (
    SELECT * FROM earliest WHERE badge_id NOT IN (SELECT badge_id FROM known)
)
SELECT 'student' AS role, student_id AS person_id, badge_id, name, department, year_or_sem FROM students
UNION ALL
SELECT 'teacher', teacher_id, badge_id, name, department, NULL FROM teachers
UNION ALL
SELECT 'student', (SELECT coalesce(max(student_id), 0) FROM students)
                  + row_number() OVER (ORDER BY received_at, feed_row_id),
       badge_id, name, department, year_or_sem
FROM new WHERE r = 'student'
UNION ALL
SELECT 'teacher', (SELECT coalesce(max(teacher_id), 0) FROM teachers)
                  + row_number() OVER (ORDER BY received_at, feed_row_id),
       badge_id, name, department, NULL
FROM new WHERE r = 'teacher'
