-- Stored rows of every input table.
SELECT 'badge_swipes' AS table_name, count(*) AS row_count FROM badge_swipes
UNION ALL SELECT 'swipe_exports', count(*) FROM swipe_exports
UNION ALL SELECT 'students', count(*) FROM students
UNION ALL SELECT 'teachers', count(*) FROM teachers
UNION ALL SELECT 'roster_feed', count(*) FROM roster_feed
