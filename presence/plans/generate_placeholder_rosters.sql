-- Rosters plus placeholder people 1..2000 and 1..150 whose badges are absent.
WITH depts(r, dept) AS (VALUES (0, 'Arts'), (1, 'Business'), (2, 'Engineering'), (3, 'Law'), (4, 'Medicine'), (5, 'Science')),
s_new AS (
    SELECT 'student' AS role, n AS person_id, 'BADGE' || lpad(CAST(n AS VARCHAR), 6, '0') AS badge_id,
           'Student_' || CAST(n AS VARCHAR) AS name, dept AS department, CAST(n % 4 + 1 AS VARCHAR) AS year_or_sem
    FROM range(1, 2001) t(n) JOIN depts ON r = n % 6
), t_new AS (
    SELECT 'teacher' AS role, n AS person_id, 'TEACHER' || lpad(CAST(n AS VARCHAR), 5, '0') AS badge_id,
           'Teacher_' || CAST(n AS VARCHAR) AS name, dept AS department, CAST(NULL AS VARCHAR) AS year_or_sem
    FROM range(1, 151) t(n) JOIN depts ON r = n % 6
)
SELECT 'student' AS role, student_id AS person_id, badge_id, name, department, year_or_sem FROM students
UNION ALL
SELECT 'teacher', teacher_id, badge_id, name, department, NULL FROM teachers
UNION ALL
SELECT * FROM s_new WHERE badge_id NOT IN (SELECT badge_id FROM students)
UNION ALL
SELECT * FROM t_new WHERE badge_id NOT IN (SELECT badge_id FROM teachers)
