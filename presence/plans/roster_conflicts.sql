-- Feed records disagreeing with the stored roster on name or department.
WITH feed AS (SELECT DISTINCT * FROM roster_feed),
roster AS (SELECT badge_id, name, department FROM students UNION ALL SELECT badge_id, name, department FROM teachers)
SELECT f.feed_row_id, f.badge_id, r.name AS roster_name, f.name AS feed_name,
       r.department AS roster_department, f.department AS feed_department, f.received_at
FROM feed f JOIN roster r ON r.badge_id = f.badge_id
WHERE f.name IS DISTINCT FROM r.name OR f.department IS DISTINCT FROM r.department
