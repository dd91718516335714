-- Versions of each person's details, from the stored rosters and then the usable feed records.
WITH states AS (
    SELECT 'student' AS role, badge_id, name, department, year_or_sem, CAST(NULL AS TIMESTAMP) AS since,
           0 AS source, student_id AS id FROM students
    UNION ALL
    SELECT 'teacher', badge_id, name, department, NULL, NULL, 0, teacher_id FROM teachers
    UNION ALL
    SELECT lower(role), badge_id, name, department, CASE WHEN lower(role) = 'student' THEN year_or_sem END,
           received_at, 1, feed_row_id
    FROM (SELECT DISTINCT * FROM roster_feed)
    WHERE (lower(role) = 'student' AND regexp_full_match(badge_id, 'BADGE[0-9]{6}'))
       OR (lower(role) = 'teacher' AND regexp_full_match(badge_id, 'TEACHER[0-9]{5}'))
), compared AS (
    SELECT *, row_number() OVER w AS place, lag(name) OVER w AS old_name, lag(department) OVER w AS old_department,
           lag(year_or_sem) OVER w AS old_year
    FROM states WINDOW w AS (PARTITION BY role, badge_id ORDER BY source, since, id)
), versions AS (
    SELECT * FROM compared
    WHERE place = 1 OR name IS DISTINCT FROM old_name OR department IS DISTINCT FROM old_department
       OR year_or_sem IS DISTINCT FROM old_year
)
SELECT role, badge_id, row_number() OVER w AS version, name, department, year_or_sem, since AS valid_from,
       lead(since) OVER w AS valid_to, lead(place) OVER w IS NULL AS is_current
FROM versions WINDOW w AS (PARTITION BY role, badge_id ORDER BY place)
